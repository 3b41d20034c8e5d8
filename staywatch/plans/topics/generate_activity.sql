-- Ten passes through the directory for each of four partitions.
SELECT * FROM generated_traffic

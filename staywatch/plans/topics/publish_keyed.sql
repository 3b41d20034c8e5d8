-- The generated traffic as messages keyed by their partition.
SELECT message_id, 'topic' AS topic, partition_no, partition_no::BIT::BLOB AS msg_key,
       encode(name || ',' || gender || ',' || stay_time) AS msg_value
FROM generated_traffic

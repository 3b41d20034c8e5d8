-- The dump line of every record with a usable key.
SELECT topic, partition_no, msg_offset, dump_line FROM records WHERE NOT bad_key

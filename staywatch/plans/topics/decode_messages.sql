-- Every record with a usable key, decoded.
SELECT topic, partition_no, msg_offset, key_number, value_text FROM records WHERE NOT bad_key

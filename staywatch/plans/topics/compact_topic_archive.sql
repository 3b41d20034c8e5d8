-- One decoded row per record.
SELECT topic, partition_no, msg_offset, key_number, value_text, sent_at, arrived_at,
       arrived_at::DATE AS arrival_day, bad_key, bad_text, copies
FROM records

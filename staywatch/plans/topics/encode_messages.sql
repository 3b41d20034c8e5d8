-- Each report that fits in a line, as a message.
SELECT report_id, 'topic' AS topic, ((report_id % 4 + 4) % 4)::INTEGER AS partition_no, partition_no::BIT::BLOB AS msg_key,
       encode(name || ',' || gender || ',' || stay_time) AS msg_value
FROM reports
WHERE stay_time IS NOT NULL AND NOT contains(name, ',') AND NOT contains(gender, ',')

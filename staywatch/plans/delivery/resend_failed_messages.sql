-- The failed sends that no record matches, as messages.
SELECT send_id, topic, partition_no, send_key::BIT::BLOB AS msg_key, encode(send_text) AS msg_value
FROM receipts AS send
WHERE outcome = 'failed' AND NOT EXISTS (
    SELECT 1
    FROM raw_records AS record
    WHERE record.topic = send.topic AND record.partition_no = send.partition_no AND record.sent_at = send.sent_at
      AND record.msg_value IS NOT DISTINCT FROM encode(send.send_text)
)

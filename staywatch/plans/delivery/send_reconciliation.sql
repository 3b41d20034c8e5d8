-- Each send against the record at its offset, or against its whole partition if it has none.
WITH matches AS (
    SELECT send_id, min(record.msg_offset) AS found_offset
    FROM receipts AS send
    JOIN raw_records AS record USING (topic, partition_no, sent_at)
    WHERE msg_value IS NOT DISTINCT FROM encode(send_text) AND (send.msg_offset IS NULL OR send.msg_offset = record.msg_offset)
    GROUP BY send_id
)
SELECT send_id,
       CASE WHEN receipts.msg_offset IS NULL THEN if(found_offset IS NULL, 'lost', 'landed')
            WHEN arrived_at IS NULL THEN 'missing'
            ELSE if(found_offset IS NULL, 'changed', 'confirmed') END AS status,
       found_offset
FROM receipts
LEFT JOIN matches USING (send_id)
LEFT JOIN raw_records USING (topic, partition_no, msg_offset)

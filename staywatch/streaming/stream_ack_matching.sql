-- Each answered, acknowledged send and the record at its offset, if that came within two minutes.
SELECT send_id, send.topic, send.partition_no, send.msg_offset, arrived_at IS NOT NULL AS matched, arrived_at
FROM receipts AS send
LEFT JOIN raw_records AS record
  ON record.topic = send.topic AND record.partition_no = send.partition_no AND record.msg_offset = send.msg_offset
 AND arrived_at BETWEEN completed_at - INTERVAL 120 SECOND AND completed_at + INTERVAL 120 SECOND
WHERE send.msg_offset IS NOT NULL AND completed_at IS NOT NULL

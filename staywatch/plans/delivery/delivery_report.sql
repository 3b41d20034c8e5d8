-- The outcome and log line of each send.
SELECT send_id, topic, partition_no, msg_offset, outcome, elapsed_ms,
       CASE outcome
           WHEN 'acknowledged' THEN 'message(' || coalesce(send_key::VARCHAR, 'null') || ', ' || coalesce(send_text, 'null')
               || ') sent to partition(' || partition_no || '), offset(' || msg_offset || ') in '
               || coalesce(elapsed_ms::VARCHAR, 'null') || ' ms'
           WHEN 'failed' THEN error_text
       END AS report_line
FROM receipts

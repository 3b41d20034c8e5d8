-- Each alert as a message without a key.
SELECT 'default' AS topic, NULL::BLOB AS msg_key, encode(name || ',' || total_stay_time) AS msg_value, window_end AS sent_at
FROM alerts

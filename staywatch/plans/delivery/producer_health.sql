-- Outcomes, times and the commonest error per client and hour.
WITH sends AS (
    SELECT *, date_trunc('hour', sent_at) AS send_hour,
           CASE WHEN outcome = 'failed' THEN split_part(error_text, chr(10), 1) END AS error
    FROM receipts
)
SELECT client_id, send_hour, count(*) AS sends,
       count(*) FILTER (outcome = 'acknowledged') AS acknowledged,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'unfinished') AS unfinished,
       avg(elapsed_ms) FILTER (outcome = 'acknowledged') AS mean_ack_ms,
       max(elapsed_ms) FILTER (outcome = 'acknowledged') AS max_ack_ms,
       first(error ORDER BY same_error DESC, error) AS top_error
FROM (SELECT *, count(error) OVER (PARTITION BY client_id, send_hour, error) AS same_error FROM sends)
GROUP BY client_id, send_hour

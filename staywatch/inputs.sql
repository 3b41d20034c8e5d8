-- The tables as the SQL definitions use them: without copies, parsed, and with times as plain UTC.
WITH
split_lines AS (
    SELECT *, string_split(line_text, ',') AS fields FROM activity_lines
),
parsed_lines AS (
    SELECT file_name, line_no, line_text, len(fields) AS field_count, fields[1] AS name, fields[2] AS gender,
           regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_field,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS INTEGER) END AS strict_time,
           CASE WHEN regexp_full_match(trimmed_field, '[+-]?[0-9]+') THEN try_cast(trimmed_field AS INTEGER) END AS trimmed_time
    FROM split_lines
),
female_totals AS (
    SELECT name, sum(strict_time)::BIGINT AS total_stay_time, count(*) AS line_count
    FROM parsed_lines
    WHERE gender = 'female' AND strict_time IS NOT NULL
    GROUP BY name
),
reports AS (
    SELECT *, reported_at::DATE AS report_day
    FROM (
        SELECT DISTINCT report_id, name, gender, stay_time,
               make_timestamp(epoch_us(reported_at)) AS reported_at,
               make_timestamp(epoch_us(received_at)) AS received_at
        FROM activity_reports
    )
),
complete_reports AS (
    SELECT * FROM reports WHERE name IS NOT NULL AND stay_time IS NOT NULL AND reported_at IS NOT NULL
),
daily_totals AS (
    SELECT report_day, gender, name, sum(stay_time)::BIGINT AS total_stay_time
    FROM complete_reports
    WHERE gender IN ('female', 'male')
    GROUP BY ALL
),
directory AS (
    SELECT name, gender, entry_id
    FROM user_directory
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_id DESC) = 1
),
raw_records AS (
    SELECT topic, partition_no, msg_offset, msg_key, msg_value,
           make_timestamp(epoch_us(sent_at)) AS sent_at,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           count(*) AS copies
    FROM topic_records
    GROUP BY ALL
),
records AS (
    SELECT *,
           coalesce(octet_length(msg_key) <> 4, false) AS bad_key,
           msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL AS bad_text,
           CASE WHEN octet_length(msg_key) = 4 THEN msg_key::BIT::INTEGER END AS key_number,
           -- Bad text is cut into the longest starts of UTF-8 sequences; each incomplete one becomes U+FFFD.
           CASE WHEN NOT bad_text THEN try(decode(msg_value)) ELSE list_aggr([
               coalesce(try(decode(unhex(piece))), chr(65533))
               FOR piece IN regexp_extract_all(hex(msg_value),
                   '(?:C[2-9A-F]|D.)[89AB].'
                   || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                   || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
                   || '|..')
           ], 'string_agg', '') END AS value_text,
           coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS payload_bytes,
           'topic=' || topic || ', partition=' || partition_no || ', offset=' || msg_offset
               || ', key=' || coalesce(key_number::VARCHAR, 'null')
               || ', value=' || coalesce(value_text, 'null') AS dump_line
    FROM raw_records
),
topic_stays AS (
    SELECT topic, partition_no, msg_offset, fields[1] AS name, fields[2] AS gender,
           try_cast(fields[3] AS INTEGER) AS stay_time, sent_at, arrived_at
    FROM (SELECT *, string_split(value_text, ',') AS fields FROM records WHERE topic IN ('topic', 'topic_mobile'))
    WHERE regexp_full_match(fields[3], '[+-]?[0-9]+') AND try_cast(fields[3] AS INTEGER) IS NOT NULL
),
female_stays AS (
    SELECT * FROM topic_stays WHERE gender = 'female'
),
window_totals AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) - to_seconds(10 * back) AS window_start,
           window_start + INTERVAL 30 SECOND AS window_end, name, sum(stay_time)::BIGINT AS total_stay_time
    FROM female_stays, range(3) AS slides(back)
    GROUP BY window_start, name
),
alerts AS (
    SELECT * FROM window_totals WHERE total_stay_time > 27
),
receipts AS (
    SELECT *,
           datediff('millisecond', sent_at, completed_at) AS elapsed_ms,
           CASE WHEN msg_offset IS NOT NULL THEN 'acknowledged'
                WHEN error_text IS NOT NULL THEN 'failed'
                ELSE 'unfinished' END AS outcome
    FROM (
        SELECT DISTINCT * REPLACE (
            make_timestamp(epoch_us(sent_at)) AS sent_at,
            make_timestamp(epoch_us(completed_at)) AS completed_at
        )
        FROM send_receipts
    )
),
commits AS (
    SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at) FROM offset_commits
),
positions AS (
    SELECT group_name, topic, partition_no, next_offset
    FROM commits
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id DESC) = 1
),
log_ends AS (
    SELECT topic, partition_no, min(msg_offset) AS lowest, max(msg_offset) + 1 AS end_offset
    FROM topic_records
    GROUP BY ALL
),
unread_records AS (
    SELECT records.*
    FROM records
    JOIN log_ends USING (topic, partition_no)
    LEFT JOIN (SELECT * FROM positions WHERE group_name = 'consumergroup') USING (topic, partition_no)
    WHERE topic = 'topic' AND (next_offset IS NULL OR next_offset > end_offset OR msg_offset >= next_offset)
),
generated_traffic AS (
    WITH roster AS (
        SELECT row_number() OVER (ORDER BY entry_id) - 1 AS place, count(*) OVER () AS users, name, gender
        FROM directory
        WHERE NOT contains(name, ',') AND NOT contains(gender, ',')
    )
    SELECT burst * users + (place - 314 % users + users) % users AS message_id,
           (burst % 4)::INTEGER AS partition_no, name, gender,
           (('0x' || md5('42:' || message_id)[:8])::BIGINT % 3)::INTEGER AS stay_time
    FROM roster, range(40) AS bursts(burst)
)

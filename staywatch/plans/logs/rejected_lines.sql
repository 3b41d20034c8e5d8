-- Lines without a strict stay time, and the first reason that applies.
SELECT file_name, line_no, line_text,
       CASE WHEN field_count < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(trimmed_field, '[+-]?[0-9]+') THEN 'not_integer'
            WHEN trimmed_time IS NULL THEN 'out_of_range'
            ELSE 'padded' END AS reason
FROM parsed_lines
WHERE strict_time IS NULL

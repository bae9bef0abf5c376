WITH findings AS (
    SELECT line_id, fields_found, count(*) AS fields_expected,
           arg_min(column_name, place) FILTER (NOT fits) AS misfit,
           arg_min(column_name, place) FILTER (text IS NULL AND column_name IN ('srch_id', 'prop_id')) AS empty_key
    FROM $delivered_fields GROUP BY ALL
)
SELECT line_id, file_name, line_no,
       CASE WHEN fields_found <> fields_expected THEN 'field_count'
            WHEN misfit IS NOT NULL THEN 'bad_value'
            WHEN empty_key IS NOT NULL THEN 'missing_key' END AS reason,
       fields_found,
       CASE reason WHEN 'bad_value' THEN misfit WHEN 'missing_key' THEN empty_key END AS bad_column,
       raw_line
FROM findings JOIN log_lines USING (line_id)
WHERE reason IS NOT NULL

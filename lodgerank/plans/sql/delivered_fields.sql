-- One row per expected field of every delivered line that is neither empty nor a header.
WITH layout AS (
    SELECT false AS is_test, column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE train_impressions)
    UNION ALL
    SELECT true, column_name, column_type, row_number() OVER () FROM (DESCRIBE test_impressions)
), lines AS (
    SELECT *, regexp_replace(raw_line, '\r\z', '') AS line, string_split(line, ',') AS fields FROM log_lines
)
SELECT line_id, is_test, place, column_name, len(fields) AS fields_found,
       CASE WHEN fields[place] NOT IN ('', 'NULL', 'NaN') THEN fields[place] END AS text,
       text IS NULL OR coalesce(CASE column_type
           WHEN 'INTEGER' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
           WHEN 'BIGINT' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN 'DOUBLE' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                              AND isfinite(try_cast(text AS DOUBLE))
           ELSE strftime(try_strptime(text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = text
       END, false) AS fits
FROM lines JOIN layout USING (is_test)
WHERE line <> '' AND NOT starts_with(line, 'srch_id,')

SELECT * EXCLUDE (line_id), line_id, count(*) OVER impression AS versions
FROM $ingest_impression_csv
WINDOW impression AS (PARTITION BY is_test, srch_id, prop_id)
QUALIFY line_id = max(line_id) OVER impression

WITH candidates AS (
    SELECT DISTINCT * EXCLUDE (is_test), NULL::BIGINT AS line_id FROM $logs_without_nan WHERE NOT is_test
    UNION ALL BY NAME
    SELECT * EXCLUDE (is_test) FROM $ingest_impression_csv WHERE NOT is_test
)
SELECT *,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN bool_or(line_id IS NULL) OVER impression THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM candidates
WINDOW impression AS (PARTITION BY srch_id, prop_id)
QUALIFY line_id IS NOT DISTINCT FROM max(line_id) OVER impression

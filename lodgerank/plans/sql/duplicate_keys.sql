SELECT log_name, 'prop_id' AS key_column, srch_id, prop_id AS key_value, count(*) AS row_count, 1 AS hotels
FROM $both_logs GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'train', 'position', srch_id, position, count(*), count(DISTINCT prop_id)
FROM train_impressions GROUP BY ALL HAVING count(*) > 1

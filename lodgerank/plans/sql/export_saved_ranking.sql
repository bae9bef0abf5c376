WITH impressions AS (SELECT DISTINCT * FROM test_impressions),
nodes AS (SELECT *, 0 AS class_no FROM ranker_nodes)
SELECT srch_id, prop_id, score, row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, prop_id) AS rank_no
FROM $class_margins

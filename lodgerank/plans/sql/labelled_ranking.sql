-- The labelled impressions as the saved ranker scores and orders them.
WITH impressions AS $labelled_impressions,
nodes AS (SELECT *, 0 AS class_no FROM ranker_nodes)
SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, prop_id) AS rank_no
FROM impressions JOIN $class_margins USING (srch_id, prop_id)

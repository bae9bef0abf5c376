WITH splits AS (
    SELECT 'ranker' AS model_name, feature, gain FROM ranker_nodes WHERE NOT is_leaf
    UNION ALL
    SELECT 'classifier', feature, gain FROM classifier_nodes WHERE NOT is_leaf
)
SELECT model_name, kind, feature, importance,
       row_number() OVER (PARTITION BY model_name, kind ORDER BY importance DESC, feature) AS rank_no
FROM (SELECT model_name, feature, sum(gain) AS gain, count(*)::DOUBLE AS split FROM splits GROUP BY ALL)
UNPIVOT (importance FOR kind IN (gain, split))
QUALIFY rank_no <= 20

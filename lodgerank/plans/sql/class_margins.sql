-- The sum of the leaves that each row of `impressions` reaches in each class's trees of `nodes`.
-- The enclosing statement defines both.
WITH RECURSIVE cells AS (
    SELECT search, hotel, feature, nullif(x, 'NaN') AS x
    FROM (SELECT srch_id AS search, prop_id AS hotel, COLUMNS(* EXCLUDE (date_time))::DOUBLE FROM impressions)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (search, hotel))))
), walk AS (
    SELECT srch_id AS search, prop_id AS hotel, class_no, tree_no, node_no
    FROM impressions JOIN nodes ON node_no = 0
    UNION ALL
    SELECT search, hotel, class_no, tree_no,
           if(CASE WHEN x IS NULL THEN missing_left
                   WHEN len(left_values) > 0 THEN list_contains(left_values, x)
                   ELSE x <= threshold END, left_no, right_no)
    FROM walk JOIN nodes USING (class_no, tree_no, node_no) JOIN cells USING (search, hotel, feature)
)
SELECT search AS srch_id, hotel AS prop_id, class_no, sum(leaf_value) AS score,
       [step[2] FOR step IN list_sort(list([tree_no, leaf_value]))] AS steps
FROM walk JOIN nodes USING (class_no, tree_no, node_no) WHERE is_leaf GROUP BY ALL

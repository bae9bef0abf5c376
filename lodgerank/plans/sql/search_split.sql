WITH searches AS (
    SELECT srch_id, count(DISTINCT prop_id) AS impressions, count(*) OVER () AS n,
           row_number() OVER (ORDER BY md5('124:' || srch_id), srch_id) AS place_124,
           row_number() OVER (ORDER BY md5('123:' || srch_id), srch_id) AS place_123
    FROM train_impressions GROUP BY srch_id
)
SELECT srch_id, impressions,
       CASE WHEN place_124 <= 85 * n // 100 THEN 'train'
            WHEN place_124 <= 85 * n // 100 + n // 10 THEN 'validation' ELSE 'test' END AS three_way,
       if(place_124 <= 9 * n // 10, 'train', 'validation') AS two_way,
       if(place_123 <= 9 * n // 10, 'train', 'validation') AS pointwise
FROM searches

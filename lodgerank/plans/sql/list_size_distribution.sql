WITH lists AS (
    SELECT 'all' AS display_mode, count(DISTINCT prop_id) AS list_size FROM train_impressions GROUP BY srch_id
    UNION ALL
    SELECT if(random_bool = 1, 'random', 'ranked'), count(DISTINCT prop_id)
    FROM train_impressions GROUP BY srch_id, random_bool
)
SELECT display_mode, list_size, count(*) AS searches,
       count(*) / sum(count(*)) OVER (PARTITION BY display_mode) AS search_share
FROM lists GROUP BY display_mode, list_size

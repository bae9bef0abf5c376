SELECT prop_id, count(*) AS impressions, ln(count(*)) AS log_impressions,
       avg((position <= 5)::INTEGER) AS top5_share, avg(list_size) AS mean_list_size
FROM (SELECT *, count(*) OVER (PARTITION BY srch_id) AS list_size FROM train_impressions)
GROUP BY prop_id

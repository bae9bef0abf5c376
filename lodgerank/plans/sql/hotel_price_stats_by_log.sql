SELECT log_name, prop_id, prop_country_id, count(price) AS price_count, avg(price) AS price_mean,
       median(price) AS price_median, stddev_samp(price) AS price_std
FROM (SELECT *, nullif(price_usd, 'NaN') AS price FROM $both_logs)
WHERE prop_id IN (SELECT prop_id FROM train_impressions INTERSECT SELECT prop_id FROM test_impressions)
GROUP BY ALL

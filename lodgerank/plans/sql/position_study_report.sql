SELECT random_bool, list_size, position, count(*) AS impressions,
       avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM (SELECT *, count(*) OVER (PARTITION BY srch_id, random_bool) AS list_size FROM train_impressions)
GROUP BY ALL

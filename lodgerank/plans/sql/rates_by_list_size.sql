SELECT list_size, count(DISTINCT srch_id) AS searches, count(*) AS impressions,
       avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM (SELECT *, count(*) OVER (PARTITION BY srch_id) AS list_size FROM train_impressions)
GROUP BY list_size

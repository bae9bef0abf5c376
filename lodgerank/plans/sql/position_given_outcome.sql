SELECT outcome, random_bool, position, count(*) AS impressions,
       count(*) / sum(count(*)) OVER (PARTITION BY outcome, random_bool) AS share_in_mode,
       count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS share_overall
FROM train_impressions UNPIVOT (flag FOR outcome IN (booking_bool AS 'booking', click_bool AS 'click'))
WHERE flag = 1 GROUP BY outcome, random_bool, position

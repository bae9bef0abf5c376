SELECT random_bool, position, count(*) AS impressions, sum(click_bool)::BIGINT AS clicks,
       sum(booking_bool)::BIGINT AS bookings, avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate,
       click_rate / nullif(sum(click_rate) OVER mode, 0) AS click_norm,
       booking_rate / nullif(sum(booking_rate) OVER mode, 0) AS booking_norm
FROM train_impressions GROUP BY random_bool, position
WINDOW mode AS (PARTITION BY random_bool)

SELECT date_time::DATE AS search_date, random_bool, position, count(*) AS impressions,
       sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
       avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM train_impressions GROUP BY ALL

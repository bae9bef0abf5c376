SELECT srch_id, prop_country_id, count(*) OVER (PARTITION BY srch_id) AS countries,
       count(*) AS impressions, sum(booking_bool)::BIGINT AS bookings
FROM train_impressions GROUP BY srch_id, prop_country_id
QUALIFY countries > 1

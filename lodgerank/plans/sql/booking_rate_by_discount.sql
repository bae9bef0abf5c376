SELECT random_bool, round_even(comp_best_discount / 50 * 10, 0)::BIGINT AS bucket, count(*) AS impressions,
       sum(booking_bool)::BIGINT AS bookings, avg(booking_bool) AS booking_rate
FROM $competitor_offers
WHERE NOT is_test AND comp_best_discount IS NOT NULL
GROUP BY ALL

WITH buckets AS (
    SELECT booking_bool,
           round_even(nullif(prop_review_score, 'NaN') * 100, 0)::BIGINT AS review_score,
           round_even(nullif(prop_location_score2, 'NaN') * 100, 0)::BIGINT AS location_score2,
           (review_score IS NULL)::BIGINT AS review_missing,
           (location_score2 IS NULL)::BIGINT AS location_score2_missing,
           coalesce(prop_review_score < 0.1, false)::BIGINT AS review_near_zero
    FROM train_impressions
)
SELECT segment, bucket, count(*) AS impressions, sum(booking_bool)::BIGINT AS bookings,
       avg(booking_bool) AS booking_rate
FROM buckets UNPIVOT (bucket FOR segment IN (COLUMNS(* EXCLUDE (booking_bool))))
GROUP BY ALL

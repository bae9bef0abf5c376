WITH impressions AS (
    SELECT DISTINCT *, nullif(prop_location_score2, 'NaN') AS x FROM $both_logs
), booked AS (
    SELECT srch_destination_id, median(x) AS booked_median, stddev_samp(x) * sign(max(x) - min(x)) AS booked_std
    FROM impressions WHERE booking_bool = 1 GROUP BY srch_destination_id
)
SELECT is_test, srch_id, prop_id, booked_median, booked_std,
       x - booked_median AS score_diff, score_diff / nullif(booked_std, 0) AS score_z
FROM impressions LEFT JOIN booked USING (srch_destination_id)

WITH dates AS (
    SELECT log_name, date_time::DATE AS search,
           date_time::DATE + (srch_booking_window + floor(srch_length_of_stay / 2))::INTEGER AS midstay
    FROM $both_logs
)
SELECT log_name, date_kind, dayofyear(day) AS day_of_year, count(*) AS impressions
FROM dates UNPIVOT (day FOR date_kind IN (search, midstay))
GROUP BY ALL

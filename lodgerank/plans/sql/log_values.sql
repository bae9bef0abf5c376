-- One row per numeric cell of both logs, with NaN as null.
SELECT log_name, destination, clicked, booked, column_name, nullif(value, 'NaN') AS value
FROM (
    SELECT log_name, srch_destination_id AS destination, click_bool AS clicked, booking_bool AS booked,
           COLUMNS(* EXCLUDE (log_name, is_test, date_time))::DOUBLE
    FROM $both_logs
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (log_name, destination, clicked, booked))))
WHERE log_name = 'train' OR column_name NOT IN ('position', 'click_bool', 'gross_bookings_usd', 'booking_bool')

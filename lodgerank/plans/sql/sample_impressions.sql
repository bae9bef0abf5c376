SELECT row_number() OVER (ORDER BY md5('0:' || srch_id || ':' || prop_id), srch_id, prop_id) AS sample_no,
       * EXCLUDE (is_test, position, click_bool, gross_bookings_usd, booking_bool)
FROM (SELECT DISTINCT * FROM $logs_without_nan WHERE is_test)
QUALIFY sample_no <= 1000

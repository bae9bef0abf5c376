WITH impressions AS (
    SELECT DISTINCT is_test, srch_id, prop_id, srch_destination_id, booking_bool, srch_length_of_stay,
           date_time::DATE + srch_booking_window AS arrival
    FROM $both_logs
), nights AS (
    SELECT *, dayofyear(arrival + unnest(range(srch_length_of_stay))::INT) AS day FROM impressions
), loads AS (
    SELECT stay.is_test, stay.srch_id, stay.prop_id, count(*) FILTER (booked.prop_id = stay.prop_id) AS hotel,
           count(*) FILTER (booked.srch_destination_id = stay.srch_destination_id) AS destination
    FROM nights stay JOIN nights booked USING (day)
    WHERE booked.booking_bool = 1 AND (stay.is_test OR booked.srch_id <> stay.srch_id)
    GROUP BY ALL
)
SELECT is_test, srch_id, prop_id, coalesce(hotel, 0) AS hotel_congestion,
       coalesce(destination, 0) AS destination_congestion
FROM impressions LEFT JOIN loads USING (is_test, srch_id, prop_id)

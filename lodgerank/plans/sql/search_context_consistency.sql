WITH searches AS (
    SELECT is_test, srch_id,
           list_sort(list(DISTINCT (
               date_time, site_id, visitor_location_country_id, srch_destination_id, srch_length_of_stay,
               srch_booking_window, srch_adults_count, srch_children_count, srch_room_count,
               srch_saturday_night_bool))) AS contexts,
           list_sort(list(DISTINCT srch_destination_id)) AS destinations,
           list(DISTINCT prop_id) AS hotels
    FROM $both_logs GROUP BY is_test, srch_id
)
SELECT srch_id, a.contexts = b.contexts AS same_context, a.destinations = b.destinations AS same_destination,
       len(a.hotels) AS train_hotels, len(b.hotels) AS test_hotels,
       len(list_intersect(a.hotels, b.hotels)) AS shared_hotels
FROM searches a JOIN searches b USING (srch_id)
WHERE NOT a.is_test AND b.is_test

SELECT count(*) AS impressions, count(DISTINCT srch_id) AS searches, count(DISTINCT prop_id) AS hotels,
       count(DISTINCT srch_destination_id) AS destinations,
       avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate,
       count(DISTINCT srch_id) FILTER (random_bool = 1) / nullif(searches, 0) AS random_search_share,
       count(DISTINCT prop_id) FILTER (booking_bool = 1) / nullif(hotels, 0) AS booked_hotel_share,
       avg((prop_log_historical_price = 0)::INTEGER) AS zero_history_share,
       avg((comp_known_cnt > 0)::INTEGER) AS known_competitor_share,
       count(DISTINCT (srch_destination_id, prop_country_id)) FILTER (booking_bool = 1)
           / nullif(count(DISTINCT srch_destination_id) FILTER (booking_bool = 1), 0)
           AS countries_per_booked_destination,
       (SELECT only_test / nullif(in_test, 0) FROM $id_coverage WHERE column_name = 'prop_id') AS new_hotel_share
FROM $competitor_offers WHERE NOT is_test

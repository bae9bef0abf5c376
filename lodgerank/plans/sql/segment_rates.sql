SELECT segment, segment_value, count(*) AS impressions, sum(click_bool)::BIGINT AS clicks,
       sum(booking_bool)::BIGINT AS bookings, avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM $competitor_offers
UNPIVOT (segment_value FOR segment IN (
    random_bool, visitor_location_country_id, site_id, promotion_flag, comp_known_cnt, comp_better_cnt))
WHERE NOT is_test GROUP BY ALL

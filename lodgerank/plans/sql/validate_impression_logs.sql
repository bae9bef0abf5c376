WITH logs AS $both_logs,
hotels AS $hotel_attribute_consistency,
units (log_name, rule_name, broken) AS (
    SELECT log_name, 'hotel_once', count(*) > 1 FROM logs GROUP BY log_name, srch_id, prop_id
    UNION ALL
    SELECT log_name, 'one_display_mode', count(DISTINCT random_bool) > 1 FROM logs GROUP BY log_name, srch_id
    UNION ALL
    SELECT log_name, 'one_country', count(DISTINCT prop_country_id) > 1 FROM logs GROUP BY log_name, srch_id
    UNION ALL
    SELECT log_name, 'destination_range', srch_destination_id NOT BETWEEN 0 AND 99999
    FROM logs GROUP BY log_name, srch_destination_id
    UNION ALL
    SELECT 'train', 'position_once', count(*) > 1 FROM train_impressions GROUP BY srch_id, position
    UNION ALL
    SELECT 'train', 'booking_has_click', sum(click_bool) = 0
    FROM train_impressions GROUP BY srch_id HAVING sum(booking_bool) > 0
    UNION ALL
    SELECT 'both', 'same_stars', NOT stars_agree FROM hotels
    UNION ALL
    SELECT 'both', 'same_country', NOT countries_agree FROM hotels
)
SELECT log_name, rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations, violations = 0 AS passed
FROM units GROUP BY log_name, rule_name

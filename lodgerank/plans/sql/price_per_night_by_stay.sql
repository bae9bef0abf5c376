WITH nightly AS (
    SELECT visitor_location_country_id, prop_id, srch_length_of_stay, avg(price_usd) / srch_length_of_stay AS price
    FROM $both_logs WHERE NOT isnan(price_usd) AND srch_length_of_stay >= 1
    GROUP BY visitor_location_country_id, prop_id, srch_length_of_stay
    QUALIFY list_has_all(list(srch_length_of_stay) OVER (PARTITION BY visitor_location_country_id, prop_id), [1, 2])
)
SELECT visitor_location_country_id, srch_length_of_stay, count(*) AS hotels, avg(price) AS price_per_night
FROM nightly GROUP BY ALL

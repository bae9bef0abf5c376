-- All rows of both logs, with NaN as null.
SELECT * EXCLUDE (log_name) REPLACE (
    nullif(visitor_hist_starrating, 'NaN') AS visitor_hist_starrating,
    nullif(visitor_hist_adr_usd, 'NaN') AS visitor_hist_adr_usd,
    nullif(prop_review_score, 'NaN') AS prop_review_score,
    nullif(prop_location_score1, 'NaN') AS prop_location_score1,
    nullif(prop_location_score2, 'NaN') AS prop_location_score2,
    nullif(prop_log_historical_price, 'NaN') AS prop_log_historical_price,
    nullif(price_usd, 'NaN') AS price_usd,
    nullif(srch_query_affinity_score, 'NaN') AS srch_query_affinity_score,
    nullif(orig_destination_distance, 'NaN') AS orig_destination_distance,
    nullif(comp1_rate_percent_diff, 'NaN') AS comp1_rate_percent_diff,
    nullif(comp2_rate_percent_diff, 'NaN') AS comp2_rate_percent_diff,
    nullif(comp3_rate_percent_diff, 'NaN') AS comp3_rate_percent_diff,
    nullif(comp4_rate_percent_diff, 'NaN') AS comp4_rate_percent_diff,
    nullif(comp5_rate_percent_diff, 'NaN') AS comp5_rate_percent_diff,
    nullif(comp6_rate_percent_diff, 'NaN') AS comp6_rate_percent_diff,
    nullif(comp7_rate_percent_diff, 'NaN') AS comp7_rate_percent_diff,
    nullif(comp8_rate_percent_diff, 'NaN') AS comp8_rate_percent_diff,
    nullif(gross_bookings_usd, 'NaN') AS gross_bookings_usd
)
FROM $both_logs

SELECT * REPLACE (
    visitor_hist_starrating::FLOAT AS visitor_hist_starrating,
    visitor_hist_adr_usd::FLOAT AS visitor_hist_adr_usd,
    prop_review_score::FLOAT AS prop_review_score,
    prop_location_score1::FLOAT AS prop_location_score1,
    prop_location_score2::FLOAT AS prop_location_score2,
    prop_log_historical_price::FLOAT AS prop_log_historical_price,
    price_usd::FLOAT AS price_usd,
    srch_query_affinity_score::FLOAT AS srch_query_affinity_score,
    orig_destination_distance::FLOAT AS orig_destination_distance,
    comp1_rate_percent_diff::FLOAT AS comp1_rate_percent_diff,
    comp2_rate_percent_diff::FLOAT AS comp2_rate_percent_diff,
    comp3_rate_percent_diff::FLOAT AS comp3_rate_percent_diff,
    comp4_rate_percent_diff::FLOAT AS comp4_rate_percent_diff,
    comp5_rate_percent_diff::FLOAT AS comp5_rate_percent_diff,
    comp6_rate_percent_diff::FLOAT AS comp6_rate_percent_diff,
    comp7_rate_percent_diff::FLOAT AS comp7_rate_percent_diff,
    comp8_rate_percent_diff::FLOAT AS comp8_rate_percent_diff,
    gross_bookings_usd::FLOAT AS gross_bookings_usd
)
FROM $logs_without_nan

WITH accepted AS (
    SELECT line_id, is_test, map_from_entries(list((column_name, text))) AS field
    FROM $delivered_fields ANTI JOIN $ingest_quarantine USING (line_id)
    GROUP BY ALL
)
SELECT line_id, is_test,
       field['srch_id']::BIGINT AS srch_id,
       field['date_time']::TIMESTAMP AS date_time,
       field['site_id']::BIGINT AS site_id,
       field['visitor_location_country_id']::BIGINT AS visitor_location_country_id,
       field['visitor_hist_starrating']::DOUBLE AS visitor_hist_starrating,
       field['visitor_hist_adr_usd']::DOUBLE AS visitor_hist_adr_usd,
       field['prop_country_id']::BIGINT AS prop_country_id,
       field['prop_id']::BIGINT AS prop_id,
       field['prop_starrating']::INTEGER AS prop_starrating,
       field['prop_review_score']::DOUBLE AS prop_review_score,
       field['prop_brand_bool']::INTEGER AS prop_brand_bool,
       field['prop_location_score1']::DOUBLE AS prop_location_score1,
       field['prop_location_score2']::DOUBLE AS prop_location_score2,
       field['prop_log_historical_price']::DOUBLE AS prop_log_historical_price,
       field['position']::INTEGER AS position,
       field['price_usd']::DOUBLE AS price_usd,
       field['promotion_flag']::INTEGER AS promotion_flag,
       field['srch_destination_id']::BIGINT AS srch_destination_id,
       field['srch_length_of_stay']::INTEGER AS srch_length_of_stay,
       field['srch_booking_window']::INTEGER AS srch_booking_window,
       field['srch_adults_count']::INTEGER AS srch_adults_count,
       field['srch_children_count']::INTEGER AS srch_children_count,
       field['srch_room_count']::INTEGER AS srch_room_count,
       field['srch_saturday_night_bool']::INTEGER AS srch_saturday_night_bool,
       field['srch_query_affinity_score']::DOUBLE AS srch_query_affinity_score,
       field['orig_destination_distance']::DOUBLE AS orig_destination_distance,
       field['random_bool']::INTEGER AS random_bool,
       field['comp1_rate']::INTEGER AS comp1_rate,
       field['comp1_inv']::INTEGER AS comp1_inv,
       field['comp1_rate_percent_diff']::DOUBLE AS comp1_rate_percent_diff,
       field['comp2_rate']::INTEGER AS comp2_rate,
       field['comp2_inv']::INTEGER AS comp2_inv,
       field['comp2_rate_percent_diff']::DOUBLE AS comp2_rate_percent_diff,
       field['comp3_rate']::INTEGER AS comp3_rate,
       field['comp3_inv']::INTEGER AS comp3_inv,
       field['comp3_rate_percent_diff']::DOUBLE AS comp3_rate_percent_diff,
       field['comp4_rate']::INTEGER AS comp4_rate,
       field['comp4_inv']::INTEGER AS comp4_inv,
       field['comp4_rate_percent_diff']::DOUBLE AS comp4_rate_percent_diff,
       field['comp5_rate']::INTEGER AS comp5_rate,
       field['comp5_inv']::INTEGER AS comp5_inv,
       field['comp5_rate_percent_diff']::DOUBLE AS comp5_rate_percent_diff,
       field['comp6_rate']::INTEGER AS comp6_rate,
       field['comp6_inv']::INTEGER AS comp6_inv,
       field['comp6_rate_percent_diff']::DOUBLE AS comp6_rate_percent_diff,
       field['comp7_rate']::INTEGER AS comp7_rate,
       field['comp7_inv']::INTEGER AS comp7_inv,
       field['comp7_rate_percent_diff']::DOUBLE AS comp7_rate_percent_diff,
       field['comp8_rate']::INTEGER AS comp8_rate,
       field['comp8_inv']::INTEGER AS comp8_inv,
       field['comp8_rate_percent_diff']::DOUBLE AS comp8_rate_percent_diff,
       field['click_bool']::INTEGER AS click_bool,
       field['gross_bookings_usd']::DOUBLE AS gross_bookings_usd,
       field['booking_bool']::INTEGER AS booking_bool
FROM accepted

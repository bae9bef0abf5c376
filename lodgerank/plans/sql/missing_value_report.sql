SELECT log_name, column_name, count(*) AS row_count, count(*) - count(value) AS missing_before,
       missing_before + count(*) FILTER (value = 0 AND column_name IN (
           'prop_starrating', 'prop_review_score', 'prop_log_historical_price', 'price_usd',
           'visitor_hist_adr_usd')) AS missing_after,
       round_even(100 * missing_after / row_count, 0)::INTEGER AS percent_missing
FROM $log_values GROUP BY log_name, column_name
HAVING missing_after > 0

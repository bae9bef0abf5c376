SELECT prop_id, prop_log_historical_price, price_usd, count(*) AS impressions, sum(booking_bool)::BIGINT AS bookings
FROM train_impressions
WHERE prop_id IN (SELECT prop_id FROM train_impressions WHERE prop_log_historical_price = 0)
  AND NOT isnan(prop_log_historical_price) AND NOT isnan(price_usd)
GROUP BY ALL

SELECT srch_id, prop_id, prop_log_historical_price, price_usd, exp(prop_log_historical_price) AS base_e,
       pow(2, prop_log_historical_price) AS base_2, pow(10, prop_log_historical_price) AS base_10
FROM train_impressions
WHERE prop_log_historical_price > 0 AND NOT isnan(prop_log_historical_price)

WITH qualities AS (
    SELECT DISTINCT is_test, srch_id, prop_id, prop_starrating::DOUBLE AS stars_z,
           nullif(prop_review_score, 'NaN') AS review_z,
           nullif(prop_location_score1, 'NaN') AS location1_z,
           nullif(prop_location_score2, 'NaN') AS location2_z,
           ln(if(nullif(price_usd, 'NaN') > 0, price_usd, NULL)) AS log_price_z
    FROM $both_logs
), cells AS (
    FROM qualities UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('_z')))
), scaler AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM cells WHERE NOT is_test GROUP BY feature
)
FROM (SELECT is_test, srch_id, prop_id, feature, (x - mean) / scale AS z FROM cells JOIN scaler USING (feature))
PIVOT (max(z) FOR feature IN ('stars_z', 'review_z', 'location1_z', 'location2_z', 'log_price_z'))

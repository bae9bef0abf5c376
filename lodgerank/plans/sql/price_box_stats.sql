WITH money AS (
    SELECT column_name, value FROM $log_values
    WHERE log_name = 'train' AND column_name IN ('price_usd', 'gross_bookings_usd', 'visitor_hist_adr_usd')
), boxes AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q25, median(value) AS q50, quantile_cont(value, 0.75) AS q75,
           q25 - 1.5 * (q75 - q25) - 1e-9 AS low, q75 + 1.5 * (q75 - q25) + 1e-9 AS high
    FROM money GROUP BY column_name
)
SELECT column_name, count(value) AS value_count, q25, q50, q75,
       min(value) FILTER (value >= low) AS low_whisker, max(value) FILTER (value <= high) AS high_whisker,
       count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
FROM money JOIN boxes USING (column_name) GROUP BY ALL

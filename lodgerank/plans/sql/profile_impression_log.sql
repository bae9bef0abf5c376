WITH figures AS (
    SELECT column_name, count(*) AS row_count, count(value) AS non_null, count(DISTINCT value) AS distinct_values,
           avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
           quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles, max(value) AS max_value
    FROM $log_values WHERE log_name = 'train' GROUP BY column_name
    UNION ALL BY NAME
    SELECT 'date_time' AS column_name, count(*) AS row_count, count(date_time) AS non_null,
           count(DISTINCT date_time) AS distinct_values
    FROM train_impressions
)
SELECT column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       row_count, non_null, (row_count - non_null) / row_count AS missing_share, distinct_values,
       mean_value, std_value, min_value, quartiles[1] AS q25, quartiles[2] AS q50, quartiles[3] AS q75, max_value
FROM figures JOIN (DESCRIBE train_impressions) USING (column_name)

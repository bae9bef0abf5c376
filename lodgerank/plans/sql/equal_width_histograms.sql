WITH present AS (
    SELECT column_name, value FROM $log_values
    WHERE log_name = 'train' AND value IS NOT NULL
      AND column_name IN ('prop_location_score1', 'prop_location_score2', 'srch_length_of_stay')
), ranges AS (
    SELECT column_name, count(*) AS total, if(column_name = 'srch_length_of_stay', 10, 100) AS b,
           if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS lo, max(value) + margin AS hi
    FROM present GROUP BY column_name
), counts AS (
    SELECT column_name, if(value = hi, b - 1, floor((value - lo) / (hi - lo) * b)) AS bin_no, count(*) AS n
    FROM present JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / b AS bin_start,
       coalesce(n, 0) AS impressions, impressions / total AS probability, probability / ((hi - lo) / b) AS density
FROM (SELECT *, unnest(range(b)) AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)

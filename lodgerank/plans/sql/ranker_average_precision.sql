WITH steps AS (
    SELECT outcome, sum(flag) AS hits, sum(sum(flag)) OVER down / sum(count(*)) OVER down AS precision_here
    FROM $labelled_ranking UNPIVOT (flag FOR outcome IN (booking_bool AS 'booking', click_bool AS 'click'))
    GROUP BY outcome, score
    WINDOW down AS (PARTITION BY outcome ORDER BY score DESC)
)
SELECT outcome, sum(hits)::BIGINT AS positives, count(*) AS thresholds,
       sum(hits * precision_here) / nullif(positives, 0) AS average_precision
FROM steps GROUP BY outcome

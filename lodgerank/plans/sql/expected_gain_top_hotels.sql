WITH impressions AS (SELECT DISTINCT * FROM test_impressions)
-- Rounding keeps the order of a parallel sum from separating equal scores.
SELECT srch_id, row_number() OVER (PARTITION BY srch_id ORDER BY round(score, 13) DESC, prop_id) AS rank_no,
       prop_id, p_ignored, p_clicked, p_booked, score
FROM (SELECT *, p_clicked + 4 * p_booked AS score FROM $class_probabilities)
QUALIFY rank_no <= 5

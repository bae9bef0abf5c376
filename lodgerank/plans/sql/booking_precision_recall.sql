WITH impressions AS $labelled_impressions,
decisions AS (
    SELECT *, p_booked >= threshold_percent / 100 AS predicted
    FROM (SELECT *, unnest([2, 5, 10, 20, 50]) AS threshold_percent FROM $class_probabilities)
    JOIN impressions USING (srch_id, prop_id)
)
SELECT threshold_percent,
       count(*) FILTER (predicted AND booking_bool = 1) AS true_positives,
       count(*) FILTER (predicted AND booking_bool = 0) AS false_positives,
       count(*) FILTER (NOT predicted AND booking_bool = 1) AS false_negatives,
       count(*) FILTER (NOT predicted AND booking_bool = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_score
FROM decisions GROUP BY threshold_percent

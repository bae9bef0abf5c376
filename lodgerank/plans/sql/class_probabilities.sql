-- The saved classifier's probabilities for each row of `impressions`, which the enclosing statement defines.
WITH nodes AS (FROM classifier_nodes)
SELECT srch_id, prop_id,
       sum(exp(score)) FILTER (class_no = 0) / sum(exp(score)) AS p_ignored,
       sum(exp(score)) FILTER (class_no = 1) / sum(exp(score)) AS p_clicked,
       sum(exp(score)) FILTER (class_no = 2) / sum(exp(score)) AS p_booked
FROM $class_margins GROUP BY ALL

SELECT prop_id, count(*) - count(nullif(prop_review_score, 'NaN')) AS rows_without,
       count(nullif(prop_review_score, 'NaN')) AS rows_with
FROM train_impressions GROUP BY prop_id
HAVING rows_without > 0 AND rows_with > 0

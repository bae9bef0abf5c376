SELECT prop_id, srch_destination_id, min(log_name) AS log_name,
       prop_id IN (SELECT prop_id FROM train_impressions INTERSECT SELECT prop_id FROM test_impressions)
           AS hotel_in_both
FROM $both_logs GROUP BY prop_id, srch_destination_id HAVING count(DISTINCT is_test) = 1

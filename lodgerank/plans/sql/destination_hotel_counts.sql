SELECT srch_destination_id, prop_country_id, prop_id,
       count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows
FROM $both_logs GROUP BY ALL

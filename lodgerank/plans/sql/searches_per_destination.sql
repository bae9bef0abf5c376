SELECT srch_destination_id, count(DISTINCT (is_test, srch_id)) AS searches,
       count(DISTINCT prop_id) AS hotels, count(*) AS impressions
FROM $both_logs GROUP BY ALL

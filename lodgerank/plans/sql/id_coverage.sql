SELECT column_name,
       count(DISTINCT id) FILTER (NOT is_test) AS in_train,
       count(DISTINCT id) FILTER (is_test) AS in_test,
       in_train + in_test - count(DISTINCT id) AS in_both,
       in_train - in_both AS only_train,
       in_test - in_both AS only_test
FROM $both_logs
UNPIVOT (id FOR column_name IN (
    srch_id, prop_id, site_id, visitor_location_country_id, prop_country_id, srch_destination_id))
GROUP BY column_name

SELECT prop_id, list(srch_destination_id ORDER BY srch_destination_id) AS destinations,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(bookings)::BIGINT AS bookings,
       sum(impressions) / (SELECT count(*) FROM train_impressions) AS log_share
FROM $pair_binomial_tests
WHERE impressions > 10 AND (click_pvalue < 0.01 OR booking_pvalue < 0.01)
GROUP BY prop_id

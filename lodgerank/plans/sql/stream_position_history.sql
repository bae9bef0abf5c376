SELECT prop_id, srch_destination_id, count(*) AS appearances, ln(count(*)) AS log_count,
       avg(position) AS avg_position, stddev_samp(position) AS std_position
FROM $labelled_impressions WHERE random_bool = 0 GROUP BY ALL

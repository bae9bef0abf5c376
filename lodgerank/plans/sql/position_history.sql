SELECT DISTINCT ON (prop_id, srch_destination_id) prop_id, srch_destination_id,
       avg(ranked_at) OVER pair AS pair_avg_position, stddev_samp(ranked_at) OVER pair AS pair_std_position,
       ln(nullif(count(ranked_at) OVER pair, 0)) AS pair_log_count, avg(list_size) OVER pair AS pair_avg_list_size,
       avg(ranked_at) OVER hotel AS hotel_avg_position, stddev_samp(ranked_at) OVER hotel AS hotel_std_position,
       ln(nullif(count(ranked_at) OVER hotel, 0)) AS hotel_log_count, avg(list_size) OVER hotel AS hotel_avg_list_size
FROM (
    SELECT *, if(random_bool = 0, position, NULL) AS ranked_at, count(*) OVER (PARTITION BY srch_id) AS list_size
    FROM $labelled_impressions
)
WINDOW hotel AS (PARTITION BY prop_id), pair AS (PARTITION BY prop_id, srch_destination_id)

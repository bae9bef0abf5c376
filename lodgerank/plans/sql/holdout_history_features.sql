WITH impressions AS (
    SELECT *, two_way AS split_name,
           if(two_way = 'train', count(*) OVER (PARTITION BY srch_id), NULL) AS list_size,
           if(two_way = 'train' AND random_bool = 0, position, NULL) AS ranked_at,
           if(bool_or(two_way = 'validation') OVER (PARTITION BY prop_id), ranked_at, NULL) AS hotel_at,
           if(bool_or(two_way = 'validation') OVER (PARTITION BY prop_id, srch_destination_id), ranked_at, NULL)
               AS pair_at
    FROM $labelled_impressions JOIN $search_split USING (srch_id)
)
SELECT srch_id, prop_id, split_name,
       avg(hotel_at) OVER hotel AS hotel_avg_position, stddev_samp(hotel_at) OVER hotel AS hotel_std_position,
       ln(nullif(count(hotel_at) OVER hotel, 0)) AS hotel_log_count, avg(list_size) OVER hotel AS hotel_avg_list_size,
       avg(pair_at) OVER pair AS pair_avg_position, stddev_samp(pair_at) OVER pair AS pair_std_position,
       ln(nullif(count(pair_at) OVER pair, 0)) AS pair_log_count, avg(list_size) OVER pair AS pair_avg_list_size
FROM impressions
WINDOW hotel AS (PARTITION BY prop_id), pair AS (PARTITION BY prop_id, srch_destination_id)

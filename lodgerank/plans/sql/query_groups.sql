SELECT srch_id, row_number() OVER (ORDER BY srch_id) - 1 AS group_no, count(*) AS group_size,
       (sum(count(*)) OVER (ORDER BY srch_id) - count(*))::BIGINT AS first_row,
       list(booking_bool + click_bool ORDER BY prop_id) AS targets
FROM $labelled_impressions GROUP BY srch_id

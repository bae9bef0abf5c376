SELECT srch_id, prop_id, position, click_bool, booking_bool, count(*) OVER search AS list_size,
       max(position) OVER search > list_size AS beyond_size,
       list_size = 5 AND bool_or(position = 5) OVER search AS fifth_of_five
FROM $labelled_impressions
WINDOW search AS (PARTITION BY srch_id)
QUALIFY beyond_size OR fifth_of_five

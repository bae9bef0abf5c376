SELECT DISTINCT t.srch_id, t.prop_id, a.srch_id AS archive_srch_id,
       (a.date_time, a.site_id, a.srch_destination_id) = (t.date_time, t.site_id, t.srch_destination_id)
           AS same_context,
       a.position, a.click_bool, a.booking_bool
FROM archive_impressions a
JOIN test_impressions t ON t.srch_id = a.srch_id - 332787 AND t.prop_id = a.prop_id

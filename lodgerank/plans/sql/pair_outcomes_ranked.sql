SELECT prop_id, srch_destination_id, count(*) AS impressions, sum(click_bool)::BIGINT AS clicks,
       sum(booking_bool)::BIGINT AS bookings, clicks > 0 AS ever_clicked, bookings > 0 AS ever_booked,
       row_number() OVER (ORDER BY bookings DESC, prop_id, srch_destination_id) AS rank_no
FROM train_impressions GROUP BY prop_id, srch_destination_id

SELECT srch_destination_id, prop_country_id, count(*) OVER destination AS countries,
       count(*) AS bookings, count(*) / sum(count(*)) OVER destination AS booking_share
FROM train_impressions WHERE booking_bool = 1 GROUP BY srch_destination_id, prop_country_id
WINDOW destination AS (PARTITION BY srch_destination_id)
QUALIFY countries > 1

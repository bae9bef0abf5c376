WITH searches AS (
    SELECT DISTINCT srch_id, random_bool,
           max(booking_bool) OVER search = 1 AS has_booking, max(click_bool) OVER search = 1 AS has_click
    FROM train_impressions WINDOW search AS (PARTITION BY srch_id)
)
SELECT random_bool, count(*) AS searches, count(*) / sum(count(*)) OVER () AS mode_share,
       count(*) FILTER (has_booking) AS booked,
       count(*) FILTER (has_click AND NOT has_booking) AS clicked_only,
       count(*) - booked - clicked_only AS no_action,
       booked / count(*) AS booked_share, clicked_only / count(*) AS clicked_only_share,
       no_action / count(*) AS no_action_share
FROM searches GROUP BY random_bool

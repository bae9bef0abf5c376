SELECT clicks, count(*) AS searches
FROM (SELECT sum(click_bool)::BIGINT AS clicks FROM train_impressions GROUP BY srch_id HAVING max(booking_bool) = 1)
GROUP BY clicks

SELECT log_name, srch_destination_id, prop_country_id, count(*) AS impressions,
       avg(stars) AS stars_mean, median(stars) AS stars_median, stddev_samp(stars) AS stars_std,
       avg(review) AS review_mean, median(review) AS review_median, stddev_samp(review) AS review_std,
       avg(location) AS location_mean, median(location) AS location_median, stddev_samp(location) AS location_std
FROM (
    SELECT *, prop_starrating::DOUBLE AS stars, nullif(prop_review_score, 'NaN') AS review,
           nullif(prop_location_score1, 'NaN') AS location
    FROM $both_logs
)
GROUP BY ALL

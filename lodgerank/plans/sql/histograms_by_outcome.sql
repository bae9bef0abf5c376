SELECT column_name,
       floor(CASE column_name
           WHEN 'prop_location_score1' THEN value * 10
           WHEN 'prop_location_score2' THEN value * 10
           WHEN 'prop_review_score' THEN value + 0.5
           WHEN 'srch_booking_window' THEN value
           WHEN 'orig_destination_distance' THEN value / 100 END)::BIGINT AS bin_no,
       count(*) AS impressions, sum(clicked)::BIGINT AS clicked, sum(booked)::BIGINT AS booked
FROM $log_values
WHERE log_name = 'train' AND bin_no IS NOT NULL
GROUP BY column_name, bin_no

-- The labelled log without repeats.
SELECT DISTINCT *, 4 * booking_bool + click_bool AS relevance FROM train_impressions

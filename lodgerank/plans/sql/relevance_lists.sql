-- Each search's relevance values in displayed and in ideal order, with their DCG under both gain rules.
SELECT *,
       list_sum([r / ln(i + 1) FOR r, i IN shown[:5]]) AS dcg,
       list_sum([r / ln(i + 1) FOR r, i IN ideal[:5]]) AS ideal_dcg,
       list_sum([(2 ** r - 1) / ln(i + 1) FOR r, i IN shown[:5]]) AS exponential_dcg,
       list_sum([(2 ** r - 1) / ln(i + 1) FOR r, i IN ideal[:5]]) AS exponential_ideal_dcg
FROM (
    SELECT srch_id, min(site_id) AS site_id, max(random_bool) AS random_bool, count(*) AS impressions,
           sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
           list(relevance ORDER BY position, prop_id) AS shown, list(relevance ORDER BY relevance DESC) AS ideal
    FROM $labelled_impressions GROUP BY srch_id
)

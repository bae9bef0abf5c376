WITH impressions AS $labelled_impressions,
scored AS (
    SELECT srch_id, prop_id, relevance, unnest(['expected_gain', 'click_only', 'booking_only']) AS scoring_rule,
           unnest([p_clicked + 4 * p_booked, p_clicked, p_booked]) AS score
    FROM $class_probabilities JOIN impressions USING (srch_id, prop_id)
), lists AS (
    SELECT srch_id, scoring_rule, list(relevance ORDER BY round(score, 13) DESC, prop_id)[:5] AS top
    FROM scored GROUP BY ALL
)
SELECT scoring_rule, count(*) AS searches,
       avg(list_sum([r / ln(i + 1) FOR r, i IN top]) / (ideal_dcg + 1e-6)) AS mean_ndcg,
       count(*) FILTER (ideal_dcg > 0) AS relevant_searches,
       avg(list_sum([(2 ** r - 1) / ln(i + 1) FOR r, i IN top]) / nullif(exponential_ideal_dcg, 0))
           AS mean_ndcg_exponential
FROM lists JOIN $relevance_lists USING (srch_id) GROUP BY scoring_rule

SELECT random_bool, count(*) AS searches, avg(dcg / (ideal_dcg + 1e-6)) AS mean_ndcg,
       count(*) FILTER (ideal_dcg > 0) AS relevant_searches,
       avg(exponential_dcg / exponential_ideal_dcg) FILTER (ideal_dcg > 0) AS mean_ndcg_exponential
FROM $relevance_lists GROUP BY random_bool

SELECT srch_id, shown, ideal, dcg / nullif(ideal_dcg, 0) AS ndcg_linear,
       exponential_dcg / nullif(exponential_ideal_dcg, 0) AS ndcg_exponential
FROM $relevance_lists

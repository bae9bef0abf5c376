SELECT srch_id, impressions, ranked.dcg, ideal_dcg, ranked.dcg / (ideal_dcg + 1e-6) AS ndcg
FROM (
    SELECT srch_id, sum(relevance / ln(rank_no + 1)) AS dcg FROM $labelled_ranking WHERE rank_no <= 5 GROUP BY srch_id
) ranked
JOIN $relevance_lists USING (srch_id)

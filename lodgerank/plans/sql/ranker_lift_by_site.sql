SELECT site_id, random_bool, count(*) AS searches, avg(ndcg) AS ranker_ndcg, avg(displayed) AS displayed_ndcg,
       count(*) FILTER (ndcg > displayed + 1e-9) AS wins, count(*) FILTER (ndcg < displayed - 1e-9) AS losses
FROM (SELECT *, dcg / (ideal_dcg + 1e-6) AS displayed FROM $relevance_lists)
JOIN $saved_ranker_ndcg USING (srch_id)
GROUP BY ALL

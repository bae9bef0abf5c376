WITH RECURSIVE staged AS (
    SELECT srch_id, relevance, round_no,
           row_number() OVER (PARTITION BY srch_id, round_no ORDER BY list_sum(steps[:round_no]) DESC, prop_id) AS place
    FROM (SELECT srch_id, prop_id, relevance, steps, generate_subscripts(steps, 1) AS round_no FROM $labelled_ranking)
), curve AS MATERIALIZED (
    SELECT round_no, sum(relevance / ln(place + 1) / (ideal_dcg + 1e-6)) / count(DISTINCT srch_id) AS mean_ndcg
    FROM staged JOIN $relevance_lists USING (srch_id) WHERE place <= 5 GROUP BY round_no
), progress AS (
    SELECT round_no, mean_ndcg, round_no AS best_round, mean_ndcg AS best FROM curve WHERE round_no = 1
    UNION ALL
    SELECT c.round_no, c.mean_ndcg, if(c.mean_ndcg > best + 1e-9, c.round_no, best_round),
           if(c.mean_ndcg > best + 1e-9, c.mean_ndcg, best)
    FROM progress p JOIN curve c ON c.round_no = p.round_no + 1 WHERE p.round_no - best_round < 350
)
SELECT round_no, mean_ndcg, best_round, round_no - best_round AS rounds_waited FROM progress

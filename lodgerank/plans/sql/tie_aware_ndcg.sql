WITH placed AS (
    SELECT *, nullif(prop_review_score, 'NaN') AS score,
           row_number() OVER (PARTITION BY srch_id ORDER BY score DESC NULLS LAST) AS place,
           row_number() OVER (PARTITION BY srch_id ORDER BY relevance DESC) AS ideal_place
    FROM $labelled_impressions
), shared AS (
    SELECT *, avg(if(place <= 5, 1 / log2(place + 1), 0)) OVER (PARTITION BY srch_id, score) AS discount FROM placed
)
SELECT srch_id, sum(relevance * discount) AS dcg,
       sum(if(ideal_place <= 5, relevance / log2(ideal_place + 1), 0)) AS ideal_dcg,
       if(ideal_dcg = 0, 0, dcg / ideal_dcg) AS ndcg
FROM shared GROUP BY srch_id

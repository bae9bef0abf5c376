WITH hotels AS (
    SELECT srch_destination_id, prop_id, avg(relevance) AS liking, avg(position) AS standing
    FROM $labelled_impressions GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY srch_destination_id ORDER BY standing, prop_id) AS place,
           row_number() OVER (PARTITION BY srch_destination_id ORDER BY liking DESC) AS ideal_place
    FROM hotels
), discounted AS (
    SELECT *, if(place <= 5, 1 / ln(place + 1), 0) AS discount, if(ideal_place <= 5, 1 / ln(ideal_place + 1), 0) AS best,
           avg(discount) OVER (PARTITION BY srch_destination_id, standing) AS shared
    FROM placed
)
SELECT srch_destination_id, count(*) AS hotels, sum(liking * discount) AS dcg, sum(liking * best) AS ideal_dcg,
       dcg / nullif(ideal_dcg, 0) AS ndcg_linear,
       sum((2 ** liking - 1) * discount) / nullif(sum((2 ** liking - 1) * best), 0) AS ndcg_exponential,
       if(ideal_dcg = 0, 0, sum(liking * shared) / ideal_dcg) AS ndcg_tie_aware
FROM discounted GROUP BY srch_destination_id

WITH graded AS (
    SELECT srch_id, prop_id, score, rank_no, [0, 1, 5][booking_bool + click_bool + 1] AS gain,
           row_number() OVER (PARTITION BY srch_id ORDER BY gain DESC) AS ideal_no
    FROM $labelled_ranking
), best AS (
    SELECT srch_id, sum(gain / log2(ideal_no + 1)) AS z FROM graded WHERE ideal_no <= 11 GROUP BY srch_id
), pairs AS (
    SELECT srch_id, unnest([i.prop_id, j.prop_id]) AS prop_id, unnest([1, -1]) AS direction,
           1 / (1 + exp(i.score - j.score)) AS rho,
           (i.gain - j.gain) * abs(1 / log2(i.rank_no + 1) - 1 / log2(j.rank_no + 1)) / z AS delta
    FROM graded i JOIN graded j USING (srch_id) JOIN best USING (srch_id)
    WHERE i.gain > j.gain AND least(i.rank_no, j.rank_no) <= 11
)
SELECT srch_id, prop_id, score, rank_no, coalesce(sum(direction * rho * delta), 0) AS gradient,
       coalesce(sum(rho * (1 - rho) * delta), 0) AS hessian
FROM graded LEFT JOIN pairs USING (srch_id, prop_id) GROUP BY ALL

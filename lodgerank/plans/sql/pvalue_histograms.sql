WITH binned AS (
    SELECT outcome, least(floor(100 * pvalue + 1e-9), 99) AS bin_no, 1 AS pair
    FROM $pair_binomial_tests UNPIVOT (pvalue FOR outcome IN (booking_pvalue AS 'booking', click_pvalue AS 'click'))
)
SELECT outcome, bin_no, bin_no / 100 AS bin_start, count(pair) AS pairs,
       pairs / nullif(sum(pairs) OVER (PARTITION BY outcome), 0) AS pair_share
FROM (FROM (VALUES ('booking'), ('click')) outcomes(outcome), range(100) bins(bin_no))
LEFT JOIN binned USING (outcome, bin_no)
GROUP BY outcome, bin_no

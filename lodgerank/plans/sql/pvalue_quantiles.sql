SELECT outcome, count(*) AS pairs, count(*) FILTER (pvalue < 0.01) AS below_one_percent,
       quantile_cont(pvalue, 0.05) AS q05, quantile_cont(pvalue, 0.5) AS q50
FROM $pair_binomial_tests UNPIVOT (pvalue FOR outcome IN (booking_pvalue AS 'booking', click_pvalue AS 'click'))
GROUP BY outcome

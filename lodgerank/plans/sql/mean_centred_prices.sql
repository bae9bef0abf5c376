SELECT srch_id, prop_id, avg(x) OVER search AS price_avg,
       stddev_samp(x) OVER search * sign(max(x) OVER search - min(x) OVER search) AS price_std,
       x - price_avg AS price_diff, price_diff / nullif(price_std, 0) AS price_z,
       ln(x) - ln(price_avg) AS price_log_diff
FROM (SELECT *, if(nullif(price_usd, 'NaN') > 0, price_usd, NULL) AS x FROM $labelled_impressions)
WINDOW search AS (PARTITION BY srch_id)

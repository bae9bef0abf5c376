-- All rows of both logs, with their competitor slots folded.
WITH slotted AS (
    SELECT *, [
        {rate: comp1_rate, inv: comp1_inv, gap: nullif(comp1_rate_percent_diff, 'NaN')},
        {rate: comp2_rate, inv: comp2_inv, gap: nullif(comp2_rate_percent_diff, 'NaN')},
        {rate: comp3_rate, inv: comp3_inv, gap: nullif(comp3_rate_percent_diff, 'NaN')},
        {rate: comp4_rate, inv: comp4_inv, gap: nullif(comp4_rate_percent_diff, 'NaN')},
        {rate: comp5_rate, inv: comp5_inv, gap: nullif(comp5_rate_percent_diff, 'NaN')},
        {rate: comp6_rate, inv: comp6_inv, gap: nullif(comp6_rate_percent_diff, 'NaN')},
        {rate: comp7_rate, inv: comp7_inv, gap: nullif(comp7_rate_percent_diff, 'NaN')},
        {rate: comp8_rate, inv: comp8_inv, gap: nullif(comp8_rate_percent_diff, 'NaN')}
    ] AS reported
    FROM $both_logs
), judged AS (
    SELECT *, [struct_insert(s, known := s.rate IS NOT NULL AND s.inv IS NOT NULL AND coalesce(s.gap, 0) <= 99)
               FOR s IN reported] AS slots
    FROM slotted
)
SELECT *,
       len([s FOR s IN slots IF s.known]) AS comp_known_cnt,
       len([s FOR s IN slots IF s.known AND s.rate = -1 AND s.inv <= 0]) AS comp_better_cnt,
       coalesce(list_sum([s.rate FOR s IN slots]), 0)::INTEGER AS comp_rate_sum,
       list_max([if(s.known AND s.inv <= 0, -s.rate * s.gap, 0)
                 FOR s IN slots IF s.rate IS NOT NULL AND s.gap IS NOT NULL]) AS comp_best_discount
FROM judged

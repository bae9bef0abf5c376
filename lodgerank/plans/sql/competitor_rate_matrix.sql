WITH cells AS (
    SELECT outcome, comp_known_cnt, comp_better_cnt, count(*) AS n, if(n > 2000, avg(flag), NULL) AS rate
    FROM $competitor_offers UNPIVOT (flag FOR outcome IN (booking_bool AS 'booking', click_bool AS 'click'))
    GROUP BY outcome, comp_known_cnt, comp_better_cnt
)
SELECT outcome, comp_known_cnt, sum(n)::BIGINT AS impressions,
       max(rate) FILTER (comp_better_cnt = 0) AS better_0,
       max(rate) FILTER (comp_better_cnt = 1) AS better_1,
       max(rate) FILTER (comp_better_cnt = 2) AS better_2,
       max(rate) FILTER (comp_better_cnt = 3) AS better_3,
       max(rate) FILTER (comp_better_cnt = 4) AS better_4,
       max(rate) FILTER (comp_better_cnt = 5) AS better_5,
       max(rate) FILTER (comp_better_cnt = 6) AS better_6,
       max(rate) FILTER (comp_better_cnt = 7) AS better_7,
       max(rate) FILTER (comp_better_cnt = 8) AS better_8
FROM cells GROUP BY ALL

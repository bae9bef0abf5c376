WITH cells AS (
    FROM (VALUES ('shown'), ('booked')) populations(population), (VALUES ('stars'), ('price')) measures(measure)
), counted AS (
    SELECT population, measure, nullif(if(measure = 'stars', prop_starrating, price_usd), 'NaN') AS x,
           nullif(if(measure = 'stars', visitor_hist_starrating, visitor_hist_adr_usd), 'NaN') AS y
    FROM $labelled_impressions, cells
    WHERE x > 0 AND y > 0 AND (population = 'shown' OR booking_bool = 1)
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM counted
    WINDOW by_x AS (PARTITION BY population, measure ORDER BY x), by_y AS (PARTITION BY population, measure ORDER BY y)
)
SELECT population, measure, count(x) AS impressions,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(pearson IS NOT NULL, corr(x_rank, y_rank), NULL) AS spearman
FROM cells LEFT JOIN ranked USING (population, measure)
GROUP BY population, measure

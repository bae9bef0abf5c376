WITH pairs AS $pair_outcomes_ranked,
cases AS (
    SELECT 'click' AS outcome, impressions AS n, clicks AS k, sum(clicks) OVER () / sum(impressions) OVER () AS p
    FROM pairs
    UNION
    SELECT 'booking', impressions, bookings, sum(bookings) OVER () / sum(impressions) OVER () FROM pairs
), masses AS (
    SELECT *, CASE WHEN p IN (0, 1) THEN (i = k)::DOUBLE
                   ELSE exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * ln(p) + (n - i) * ln(1 - p))
              END AS mass,
           max(if(i = k, mass, 0)) OVER (PARTITION BY outcome, n, k) AS observed
    FROM (SELECT *, unnest(range(n + 1)) AS i FROM cases)
), tests AS (
    SELECT outcome, n, k, least(sum(mass), 1) AS pvalue FROM masses WHERE mass <= observed * (1 + 1e-7) GROUP BY ALL
)
SELECT prop_id, srch_destination_id, impressions, clicks, bookings,
       c.pvalue AS click_pvalue, b.pvalue AS booking_pvalue
FROM pairs
JOIN tests c ON c.outcome = 'click' AND c.n = impressions AND c.k = clicks
JOIN tests b ON b.outcome = 'booking' AND b.n = impressions AND b.k = bookings

WITH qualities AS (
    SELECT DISTINCT is_request, srch_id, prop_id, 4 * booking_bool + click_bool AS label,
           [prop_starrating, prop_review_score, prop_location_score1, prop_location_score2,
            ln(if(price_usd > 0, price_usd, NULL))] AS features
    FROM (SELECT false AS is_request, * FROM train_impressions
          UNION ALL BY NAME SELECT true AS is_request, * FROM request_impressions)
), cells AS (
    SELECT * EXCLUDE (features), generate_subscripts(features, 1) AS axis, nullif(unnest(features), 'NaN') AS x
    FROM qualities
), scaler AS MATERIALIZED (
    SELECT axis, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM cells WHERE NOT is_request GROUP BY axis
), points AS MATERIALIZED (
    SELECT is_request, srch_id, prop_id, label, list(coalesce((x - mean) / scale, 0) ORDER BY axis) AS place
    FROM cells JOIN scaler USING (axis) GROUP BY ALL
), nearest AS (
    SELECT q.srch_id, q.prop_id, unnest(min(
        {distance: list_distance(q.place, t.place), search: t.srch_id, hotel: t.prop_id, label: t.label}, 5),
        recursive := true)
    FROM points q JOIN points t ON q.is_request AND NOT t.is_request GROUP BY q.srch_id, q.prop_id
)
SELECT srch_id, prop_id, avg(label) AS uniform_prediction,
       coalesce(avg(label) FILTER (distance = 0), sum(label / distance) / sum(1 / distance)) AS weighted_prediction,
       min(distance) AS nearest_distance, max(distance) AS farthest_distance
FROM nearest GROUP BY ALL

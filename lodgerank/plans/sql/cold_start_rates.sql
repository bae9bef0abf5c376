WITH sets AS (
    SELECT 'test' AS comparison, is_test AS is_new, prop_id, srch_destination_id FROM $both_logs
    UNION ALL
    SELECT 'validation', three_way = 'validation', prop_id, srch_destination_id
    FROM train_impressions JOIN $search_split USING (srch_id) WHERE three_way <> 'test'
), ids AS (
    SELECT comparison, is_new, unnest(['hotel', 'destination', 'pair']) AS id_kind,
           unnest([[prop_id], [srch_destination_id], [prop_id, srch_destination_id]]) AS id
    FROM sets
)
SELECT comparison, id_kind,
       count(DISTINCT id) FILTER (NOT is_new) AS seen_ids,
       count(DISTINCT id) FILTER (is_new) AS new_ids,
       count(DISTINCT id) - seen_ids AS unseen_ids,
       unseen_ids / nullif(new_ids, 0) AS unseen_share
FROM ids GROUP BY comparison, id_kind

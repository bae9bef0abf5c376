SELECT a.srch_id - t.srch_id AS id_offset, count(*) AS matches, count(DISTINCT t.srch_id) AS searches,
       row_number() OVER (ORDER BY matches DESC, id_offset) = 1 AS is_best
FROM (SELECT DISTINCT * FROM test_impressions) t
JOIN (SELECT DISTINCT * FROM archive_impressions) a USING (site_id, prop_id, srch_destination_id, date_time)
GROUP BY id_offset

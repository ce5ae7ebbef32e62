-- uses: placeable_ids, station_links
WITH RECURSIVE ancestry (source_id, ancestor, steps) AS (
    SELECT source_id, source_id, 1 FROM placeable_ids
    UNION ALL
    SELECT source_id, pred_id, steps + 1 FROM ancestry JOIN station_links ON succ_id = ancestor
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_length
FROM (SELECT source_id, max_by(ancestor, steps) AS root_id, max(steps) AS version_no FROM ancestry GROUP BY source_id)

-- uses: nearby_ids, station_versions
WITH RECURSIVE reach (source_id, other) AS (
    SELECT source_id, source_id FROM placeable_ids
    UNION
    SELECT source_id, b.source_id FROM reach JOIN nearby_ids ON a.source_id = other AND metres <= 150
)
SELECT source_id, site_id, count(*) OVER site AS site_ids, count(DISTINCT station_key) OVER site AS site_stations
FROM (SELECT source_id, min(other) AS site_id FROM reach GROUP BY ALL) JOIN station_versions USING (source_id)
WINDOW site AS (PARTITION BY site_id)

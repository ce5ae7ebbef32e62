-- uses: nearby_ids
WITH limits AS (SELECT max_days, unnest([50, 150, 300]) AS max_m FROM (SELECT unnest([30, 60, 120]) AS max_days)),
judged AS (
    SELECT max_days, max_m, a.station_name = b.station_name AS same_name,
        first_value(b.source_id) OVER (PARTITION BY max_days, max_m, a.source_id ORDER BY metres, gap_days, b.source_id)
            = b.source_id
        AND first_value(a.source_id) OVER (PARTITION BY max_days, max_m, b.source_id ORDER BY metres, gap_days, a.source_id)
            = a.source_id AS is_link
    FROM limits JOIN nearby_ids ON metres <= max_m AND gap_us BETWEEN 1 AND max_days * 86400000000
)
SELECT max_days, max_m, count(is_link) AS candidates, count(*) FILTER (is_link) AS links,
    (SELECT count(*) FROM placeable_ids) - links AS stations, count(*) FILTER (is_link AND same_name) AS same_name_links
FROM limits LEFT JOIN judged USING (max_days, max_m)
GROUP BY max_days, max_m

-- uses: trip_ends
WITH gathered AS (
    SELECT source_id, min(system) AS system,
        first(name ORDER BY seen DESC, name DESC) FILTER (name IS NOT NULL AND seen IS NOT NULL) AS station_name,
        min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS endpoint_events,
        ifnull(median(if(coords_are_dock, y, NULL)), median(y)) AS lat,
        ifnull(median(if(coords_are_dock, x, NULL)), median(x)) AS lng
    FROM trip_ends
    WHERE copy_no = 1
    GROUP BY source_id
)
SELECT *,
    if(source_id[1:2] = 'HB', 'Hoboken',
        if(source_id[1:2] = 'JC' OR (lng < -74.025 AND system = 'legacy'), 'Jersey City', 'New York')) AS area,
    station_name NOT ILIKE '%depot%' AND station_name NOT ILIKE '%warehouse%' AS is_public
FROM gathered

-- uses: trip_ends, station_sources
SELECT source_id, name AS station_name, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS sightings,
    bool_or(name IS NOT DISTINCT FROM station_sources.station_name) AS is_current
FROM trip_ends JOIN station_sources USING (source_id)
WHERE copy_no = 1 AND name IS NOT NULL
GROUP BY source_id, name
QUALIFY count(*) OVER (PARTITION BY source_id) > 1

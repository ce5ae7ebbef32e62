-- uses: station_versions
SELECT station_key, version_no, source_id, station_name, moved_m_from_previous,
    CAST(first_seen AS DATE) AS first_seen, CAST(last_seen AS DATE) AS last_seen, endpoint_events
FROM station_versions
WINDOW station AS (PARTITION BY station_key)
QUALIFY area <> 'New York' AND (max(version_no) OVER station >= 3 OR list_unique(list(station_name) OVER station) >= 2)

-- uses: id_changes, valid_trips
SELECT later.station_key, later.version_no, earlier.source_id AS pred_id, later.source_id AS succ_id,
    later.moved_m_from_previous, gap_days, earlier.station_name IS DISTINCT FROM later.station_name AS renamed,
    count(*) FILTER (CAST(earlier.last_seen AS DATE) - date_key BETWEEN 1 AND 28) AS trips_before,
    count(*) FILTER (date_key - CAST(later.first_seen AS DATE) BETWEEN 1 AND 28) AS trips_after
FROM id_changes LEFT JOIN valid_trips ON start_station_key = later.station_key
GROUP BY ALL

-- uses: trip_ends, station_versions
SELECT source_id,
    CASE WHEN id.endpoint_events < 10 THEN 'too_rare' WHEN id.lat IS NULL THEN 'no_position'
        WHEN started_at IS NULL THEN 'no_start_time' WHEN started_at < valid_from THEN 'before_version'
        ELSE 'after_version' END AS cause,
    count(*) FILTER (is_start) AS starts, count(*) FILTER (NOT is_start) AS ends
FROM trip_ends JOIN station_sources id USING (source_id) LEFT JOIN station_versions USING (source_id)
WHERE copy_no = 1 AND (valid_from <= started_at AND started_at < valid_to) IS NOT TRUE
GROUP BY ALL

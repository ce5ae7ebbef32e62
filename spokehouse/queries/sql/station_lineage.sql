-- uses: station_versions
SELECT source_id, station_key, version_no, count(*) OVER station AS versions,
    string_agg(source_id, '>') OVER station AS lineage,
    last_value(source_id) OVER station AS latest_source_id, last_value(station_name) OVER station AS latest_name
FROM station_versions
WINDOW station AS (PARTITION BY station_key ORDER BY version_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)

-- Well-formed current rows with empty text as null, each with its rank among its ride's copies.
-- uses: validate_raw_trips
SELECT *,
    row_number() OVER (
        PARTITION BY ride_id
        ORDER BY started_at IS NULL, replace(started_at[1:7], '-', '') <> file_month, source_file,
            rideable_type, started_at, ended_at, start_station_name, start_station_id,
            end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
    ) AS copy_no
FROM (SELECT nullif(COLUMNS(*), ''), regexp_extract(source_file, 'JC-(\d{6})', 1) AS file_month FROM trips_current)
WHERE list_has_any(
    ['started_at=' || started_at, 'ended_at=' || ended_at, 'start_lat=' || start_lat,
     'start_lng=' || start_lng, 'end_lat=' || end_lat, 'end_lng=' || end_lng],
    (SELECT list(column_name || '=' || bad_value) FROM validate_raw_trips)
) IS NOT TRUE

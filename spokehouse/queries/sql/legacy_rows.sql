-- Raw legacy rows with empty text as null, their id, and whether any value is malformed.
-- uses: validate_raw_trips
SELECT *,
    printf('L-%s-%06d', file_month, row_number() OVER (
        PARTITION BY file_month
        ORDER BY starttime, bikeid, start_station_id, tripduration, stoptime, start_station_name,
            start_station_latitude, start_station_longitude, end_station_id, end_station_name,
            end_station_latitude, end_station_longitude, usertype, birth_year, gender, source_file
    )) AS trip_id,
    list_has_any(
        ['starttime=' || starttime, 'stoptime=' || stoptime,
         'start_station_latitude=' || start_station_latitude, 'start_station_longitude=' || start_station_longitude,
         'end_station_latitude=' || end_station_latitude, 'end_station_longitude=' || end_station_longitude],
        (SELECT list(column_name || '=' || bad_value) FROM validate_raw_trips)
    ) IS TRUE AS is_malformed
FROM (SELECT nullif(COLUMNS(*), ''), regexp_extract(source_file, 'JC-(\d{6})', 1) AS file_month FROM trips_legacy)

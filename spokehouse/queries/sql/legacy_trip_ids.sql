-- uses: legacy_rows
SELECT trip_id, source_file, starttime, stoptime, bikeid, start_station_id, end_station_id
FROM legacy_rows

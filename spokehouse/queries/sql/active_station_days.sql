-- The days on which a public station had a departure from a home-area version.
-- uses: valid_trips, station_versions
SELECT DISTINCT station_key, station_name, date_key
FROM valid_trips JOIN station_versions ON station_key = start_station_key
WHERE is_latest_version AND is_public AND start_area <> 'New York'

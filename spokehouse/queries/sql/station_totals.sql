-- uses: valid_trips, station_versions
SELECT station_key, station_name, area, lat, lng, first_seen, last_seen,
    count(date_key) AS trips_all_years, count(if(year = 2024, 1, NULL)) AS trips_2024
FROM station_versions LEFT JOIN valid_trips ON start_station_key = station_key
WHERE is_latest_version
GROUP BY ALL

-- Each station's departures and arrivals over all weekday morning peaks, and the number of mornings.
-- uses: valid_trips, station_versions
WITH peak AS (SELECT * FROM valid_trips WHERE year BETWEEN 2023 AND 2024 AND day_type = 'Weekday' AND hour IN (7, 8, 9))
SELECT station_key, station_name, area, is_public, lat, lng,
    (SELECT count(*) FROM peak WHERE start_station_key = station_key) AS leaving,
    (SELECT count(*) FROM peak WHERE end_station_key = station_key) AS coming,
    (SELECT count(DISTINCT date_key) FROM peak) AS mornings
FROM station_versions
WHERE is_latest_version

-- uses: keyed_outages
WITH open_docks AS (SELECT * FROM station_versions WHERE is_latest_version AND is_public),
near AS (
    SELECT a.station_key AS home, b.station_key AS other
    FROM open_docks a JOIN open_docks b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE a.station_key <> b.station_key AND sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2 <= sin(500 / 12742000) ** 2
), around AS (SELECT home, date_key FROM near JOIN valid_trips ON start_station_key = other)
SELECT station_key, dark_from, days_dark,
    (SELECT count(*) FROM near WHERE home = station_key) AS neighbours,
    (SELECT count(*) FROM around WHERE home = station_key AND dark_from - date_key BETWEEN 1 AND days_dark) AS trips_before,
    (SELECT count(*) FROM around WHERE home = station_key AND date_key BETWEEN dark_from AND dark_to) AS trips_during
FROM keyed_outages

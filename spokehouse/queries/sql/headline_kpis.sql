-- uses: like_for_like_growth, monthly_trips, station_totals
WITH latest AS (SELECT * FROM like_for_like_growth WHERE year <= 2024 ORDER BY year DESC LIMIT 1)
SELECT count(*) AS valid_trips, count(*) / 1000000 AS valid_trips_millions,
    (SELECT CAST(ifnull(sum(jersey_city_trips), 0) AS BIGINT) FROM monthly_trips) AS jersey_city_trips,
    (SELECT year FROM latest) AS latest_year,
    (SELECT all_trips_index / 100 FROM latest) AS naive_growth,
    (SELECT same_stations_index / 100 - 1 FROM latest) AS like_for_like_growth,
    (SELECT count(*) FROM station_totals) AS stations_tracked
FROM valid_trips

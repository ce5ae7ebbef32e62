-- uses: valid_trips, same_station_cohort
WITH years AS (
    SELECT year, [count(*), count(if(start_area = 'Jersey City', 1, NULL)), count(station_key)] AS n
    FROM valid_trips LEFT JOIN same_station_cohort ON station_key = start_station_key
    GROUP BY year
), indexed AS (
    SELECT year, n, [CAST((200 * n[i] + base[i]) // nullif(2 * base[i], 0) AS DOUBLE) FOR i IN [1, 2, 3]] AS points
    FROM (SELECT *, min_by(n, year) OVER () AS base FROM years)
)
SELECT year, n[1] AS all_trips, n[2] AS jersey_city, n[3] AS same_stations,
    (SELECT count(station_key) FROM same_station_cohort) AS n_same_stations,
    points[1] AS all_trips_index, points[2] AS jersey_city_index, points[3] AS same_stations_index
FROM indexed

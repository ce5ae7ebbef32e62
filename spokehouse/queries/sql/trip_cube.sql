-- uses: valid_trips
SELECT CAST(grouping(year, start_area, rider_type, bike_type) AS INTEGER) AS rolled_up,
    year, start_area, rider_type, bike_type, count(*) AS trips, count(DISTINCT start_station_key) AS stations,
    count(*) FILTER (is_round_trip) AS round_trips, sum(round(100 * duration_min)) / 100 AS total_minutes,
    median(duration_min) AS median_minutes
FROM valid_trips
GROUP BY CUBE (year, start_area, rider_type, bike_type)
HAVING trips > 0

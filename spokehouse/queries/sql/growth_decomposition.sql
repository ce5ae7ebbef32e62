-- uses: valid_trips, same_station_cohort
WITH labelled AS (
    SELECT year, start_station_key,
        CASE WHEN start_station_key IN (SELECT station_key FROM same_station_cohort) THEN 'same_stations'
            WHEN start_area = 'Jersey City' THEN 'other_jersey_city'
            ELSE replace(lower(start_area), ' ', '_') END AS segment
    FROM valid_trips
), counted AS (
    SELECT year, segment, count(start_station_key) AS trips, count(DISTINCT start_station_key) AS stations
    FROM (SELECT DISTINCT year, unnest(['same_stations', 'other_jersey_city', 'hoboken', 'new_york']) AS segment
          FROM labelled)
    LEFT JOIN labelled USING (year, segment)
    GROUP BY ALL
)
SELECT *, trips - min_by(trips, year) OVER (PARTITION BY segment) AS added_trips,
    100 * added_trips / (SELECT count(*) FROM labelled GROUP BY year ORDER BY year LIMIT 1) AS growth_points
FROM counted

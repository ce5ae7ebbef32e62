-- uses: valid_trips
SELECT year, day_type, hour, count(*) AS trips, round(10 * count(*) / list_unique(list(date_key))) / 10 AS trips_per_day
FROM valid_trips
WHERE NOT is_out_of_window
GROUP BY ALL

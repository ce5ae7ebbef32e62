-- uses: valid_trips
SELECT station_key, year, day_type, hour, count(*) FILTER (step < 0) AS departures,
    count(*) FILTER (step > 0) AS arrivals, sum(step) / max(days) AS net_per_day
FROM (SELECT year, day_type, hour, unnest([start_station_key, end_station_key]) AS station_key, unnest([-1, 1]) AS step
      FROM valid_trips)
JOIN (SELECT year, day_type, count(DISTINCT date_key) AS days FROM valid_trips GROUP BY ALL) USING (year, day_type)
GROUP BY ALL

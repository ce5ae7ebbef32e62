-- uses: trip_ends, station_versions
SELECT source_id, count(*) AS sightings, count(*) FILTER (drift > 150) AS beyond_150m,
    median(drift) AS median_m, quantile_cont(drift, 0.95) AS p95_m, max(drift) AS max_m
FROM (
    SELECT source_id, 12742000 * asin(sqrt(sin(radians(lat - y) / 2) ** 2
        + cos(radians(lat)) * cos(radians(y)) * sin(radians(lng - x) / 2) ** 2)) AS drift
    FROM trip_ends JOIN station_versions USING (source_id)
    WHERE copy_no = 1 AND bike_type = 'electric'
)
WHERE drift IS NOT NULL
GROUP BY ALL

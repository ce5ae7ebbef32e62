-- uses: valid_trips
WITH routes AS (
    SELECT start_station_key AS a, end_station_key AS b, count(*) AS n, median(duration_min) AS minutes
    FROM valid_trips GROUP BY ALL
)
SELECT there.a AS start_station_key, there.b AS end_station_key, there.n AS trips, ifnull(back.n, 0) AS reverse_trips,
    there.n / sum(there.n) OVER (PARTITION BY there.a) AS share_of_origin,
    row_number() OVER (PARTITION BY there.a ORDER BY there.n DESC, there.b) AS destination_rank,
    there.minutes AS median_minutes
FROM routes there LEFT JOIN routes back ON back.a = there.b AND back.b = there.a

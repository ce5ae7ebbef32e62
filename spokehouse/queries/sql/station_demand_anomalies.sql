-- uses: valid_trips
WITH series AS (
    SELECT station_key, CAST(day AS DATE) AS date_key, count(started_at) AS departures
    FROM (
        SELECT start_station_key AS station_key, unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) AS day
        FROM valid_trips GROUP BY 1
    )
    LEFT JOIN valid_trips ON start_station_key = station_key AND valid_trips.date_key = day
    GROUP BY 1, 2
), judged AS (
    SELECT *, count(*) OVER past AS n, sum(departures) OVER past AS s, sum(departures * departures) OVER past AS q
    FROM series
    WINDOW past AS (PARTITION BY station_key ORDER BY date_key ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT station_key, date_key, departures, s / 28 AS mean_28d, sqrt(28 * q - s * s) / 28 AS stddev_28d,
    if(28 * departures > s, 'surge', 'slump') AS direction
FROM judged
WHERE n = 28 AND abs(28 * departures - s) >= 56 AND (28 * departures - s) * (28 * departures - s) > 9 * (28 * q - s * s)

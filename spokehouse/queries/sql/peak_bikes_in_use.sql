-- uses: valid_trips
WITH levels AS (
    SELECT instant, CAST(sum(step) OVER (ORDER BY instant) AS BIGINT) AS bikes
    FROM (SELECT unnest([started_at, ended_at, CAST(date_key AS TIMESTAMP)]) AS instant, unnest([1, -1, 0]) AS step
          FROM valid_trips)
)
SELECT date_key, trips_started, max(bikes) AS peak_bikes, first(instant ORDER BY bikes DESC, instant) AS peak_at
FROM (SELECT date_key, count(*) AS trips_started FROM valid_trips GROUP BY ALL)
JOIN levels ON CAST(instant AS DATE) = date_key
GROUP BY ALL

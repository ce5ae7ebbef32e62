-- uses: keyed_rows
SELECT trip_id, bikeid, lag(end_station_key) OVER bike AS from_station_key, start_station_key AS to_station_key,
    lag(ended_at) OVER bike AS left_at, started_at AS found_at
FROM keyed_rows
WHERE bikeid IS NOT NULL AND started_at IS NOT NULL
WINDOW bike AS (PARTITION BY bikeid ORDER BY started_at, trip_id)
QUALIFY from_station_key <> to_station_key AND left_at <= found_at

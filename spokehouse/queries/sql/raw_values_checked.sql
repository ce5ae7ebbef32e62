-- Every non-empty raw time and coordinate, with whether it can be typed.
WITH cells AS (
    SELECT 'legacy' AS system, source_file, column_name, value
    FROM trips_legacy UNPIVOT (value FOR column_name IN (
        starttime, stoptime,
        start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude))
    UNION ALL
    SELECT 'current', source_file, column_name, value
    FROM trips_current UNPIVOT (value FOR column_name IN (
        started_at, ended_at, start_lat, start_lng, end_lat, end_lng))
)
SELECT *,
    CASE WHEN column_name IN ('starttime', 'stoptime', 'started_at', 'ended_at')
        THEN regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
            AND value[1:4] > '0000' AND value[12:13] < '24' AND value[15:16] < '60' AND value[18:19] < '60'
            AND try_cast(value[1:10] AS DATE) IS NOT NULL
        ELSE regexp_full_match(value, '-?\d+(\.\d+)?')
    END AS is_sound
FROM cells
WHERE value <> ''

-- Every well-formed row of both schemas in one typed shape, republished copies included.
-- uses: legacy_rows, current_rows
WITH unified (id, system, t0, t1, id0, name0, y0, x0, id1, name1, y1, x1, rider, vehicle, source_file, bikeid, copy_no) AS (
    SELECT ride_id, 'current', started_at, ended_at,
        start_station_id, start_station_name, start_lat, start_lng,
        end_station_id, end_station_name, end_lat, end_lng,
        member_casual, rideable_type, source_file, NULL, copy_no
    FROM current_rows
    UNION ALL
    SELECT trip_id, 'legacy', starttime, stoptime,
        start_station_id, start_station_name, start_station_latitude, start_station_longitude,
        end_station_id, end_station_name, end_station_latitude, end_station_longitude,
        (MAP {'Subscriber': 'member', 'Customer': 'casual'})[usertype], 'docked_bike', source_file, bikeid, 1
    FROM legacy_rows
    WHERE NOT is_malformed
)
SELECT id AS trip_id, system, CAST(t0 AS TIMESTAMP) AS started_at, CAST(t1 AS TIMESTAMP) AS ended_at,
    id0 AS start_station_source_id, name0 AS start_station_name,
    CAST(y0 AS DOUBLE) AS start_lat, CAST(x0 AS DOUBLE) AS start_lng,
    id1 AS end_station_source_id, name1 AS end_station_name,
    CAST(y1 AS DOUBLE) AS end_lat, CAST(x1 AS DOUBLE) AS end_lng,
    rider AS rider_type,
    if(vehicle = 'electric_bike', 'electric', 'classic') AS bike_type,
    NOT vehicle = 'electric_bike' AS coords_are_dock,
    (epoch(CAST(t1[1:19] AS TIMESTAMP)) - epoch(CAST(t0[1:19] AS TIMESTAMP))) / 60 AS duration_min,
    source_file, bikeid, copy_no
FROM unified

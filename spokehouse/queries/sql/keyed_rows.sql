-- Every typed row as a fact, republished copies included.
-- uses: typed_rows, station_versions
WITH matched AS (
    SELECT t.*, a, b, sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2 AS h
    FROM typed_rows t
    LEFT JOIN station_versions a
        ON start_station_source_id = a.source_id AND a.valid_from <= started_at AND a.valid_to > started_at
    LEFT JOIN station_versions b
        ON end_station_source_id = b.source_id AND b.valid_from <= started_at AND b.valid_to > started_at
)
SELECT trip_id, system, CAST(started_at AS DATE) AS date_key, started_at, ended_at,
    round(duration_min, 2) AS duration_min, rider_type, bike_type,
    a.station_sk AS start_station_sk, a.station_key AS start_station_key,
    b.station_sk AS end_station_sk, b.station_key AS end_station_key,
    a.area AS start_area, b.area AS end_area, a.root_id = b.root_id AS is_round_trip,
    round(12742 * atan2(sqrt(h), sqrt(1 - h)), 3) AS dock_distance_km,
    list_count([start_station_source_id, end_station_source_id]) < 2 AS is_dockless,
    list_count([start_station_source_id, end_station_source_id]) > list_count([a.source_id, b.source_id])
        AS is_unresolved_station,
    matched.duration_min NOT BETWEEN 1 AND 1440 AS is_bad_duration,
    year(started_at) NOT BETWEEN 2019 AND 2024 AS is_out_of_window,
    source_file, bikeid, copy_no
FROM matched

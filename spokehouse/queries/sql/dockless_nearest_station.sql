-- uses: stg_trips, station_versions
SELECT t.system, trip_id, ended_at, station_sk, station_key, distance_m
FROM stg_trips t
LEFT JOIN LATERAL (
    SELECT station_sk, station_key, 12742000 * asin(sqrt(sin(radians(lat - end_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(end_lat)) * sin(radians(lng - end_lng) / 2) ** 2)) AS distance_m
    FROM station_versions
    WHERE is_public AND CAST(ended_at AS DATE) BETWEEN CAST(first_seen AS DATE) AND CAST(last_seen AS DATE)
        AND abs(lat - end_lat) < 0.005 AND distance_m <= 500
    ORDER BY distance_m, station_sk
    LIMIT 1
) ON true
WHERE end_station_source_id IS NULL AND ended_at IS NOT NULL AND end_lat + end_lng IS NOT NULL

-- uses: valid_trips, dim_date
WITH days AS (
    SELECT dimension, segment, date_key, count(*) AS trips
    FROM (
        SELECT date_key, unnest(['rider_type', 'bike_type', 'start_area', 'start_station_key']) AS dimension,
            unnest([rider_type, bike_type, start_area, CAST(start_station_key AS VARCHAR)]) AS segment
        FROM valid_trips WHERE trip_id IS NOT NULL
    )
    GROUP BY ALL
), sides AS (
    SELECT dimension, segment, year, month, is_weekend, precip_class, count(*) AS n, avg(ln(trips)) AS level
    FROM days JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT dimension, segment, count(*) AS cells, CAST(sum(wet.n) AS BIGINT) AS wet_days,
    exp(weighted_avg(wet.level - dry.level, least(wet.n, dry.n))) AS wet_to_dry_ratio
FROM sides wet JOIN sides dry USING (dimension, segment, year, month, is_weekend)
WHERE wet.precip_class = 'wet' AND dry.precip_class = 'dry'
GROUP BY ALL

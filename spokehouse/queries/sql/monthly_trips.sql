-- uses: valid_trips, dim_date
SELECT month_start, count(*) AS all_trips, count(if(start_area = 'Jersey City', 1, NULL)) AS jersey_city_trips,
    round(1000 * count(if(rider_type = 'casual', 1, NULL)) / all_trips) / 10 AS pct_casual,
    CAST(round(10 * sum(CAST(temp_max_c AS DECIMAL(15, 3))) / count(temp_max_c)) AS BIGINT) / 10 AS avg_temp_max_c,
    round(100 * sum(CAST(precip_mm AS DECIMAL(15, 3))) / count(precip_mm)) / 100 AS avg_precip_mm
FROM valid_trips JOIN dim_date USING (date_key)
GROUP BY month_start

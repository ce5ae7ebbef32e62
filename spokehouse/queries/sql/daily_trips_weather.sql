-- uses: valid_trips, dim_date
SELECT date_key, year, month, is_weekend, precip_class, temp_max_c, precip_mm, snowfall_cm, wind_max_kmh, trips
FROM (SELECT date_key, count(*) AS trips FROM valid_trips WHERE trip_id IS NOT NULL GROUP BY ALL)
JOIN dim_date USING (date_key)

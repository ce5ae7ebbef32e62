WITH days AS (
    SELECT obs_date, list_transform(
        [temperature_2m_max, temperature_2m_min, precipitation_sum, snowfall_sum, wind_speed_10m_max],
        lambda text: nullif(text, '')) AS measures
    FROM weather_daily
    WHERE regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND obs_date > '0001' AND try_cast(obs_date AS DATE) IS NOT NULL
)
SELECT CAST(obs_date AS DATE) AS weather_date,
    CAST(measures[1] AS DOUBLE) AS temp_max_c, CAST(measures[2] AS DOUBLE) AS temp_min_c,
    CAST(measures[3] AS DOUBLE) AS precip_mm, CAST(measures[4] AS DOUBLE) AS snowfall_cm,
    CAST(measures[5] AS DOUBLE) AS wind_max_kmh
FROM days
WHERE list_filter(measures, lambda text: NOT regexp_full_match(text, '-?\d+(\.\d+)?')) = []

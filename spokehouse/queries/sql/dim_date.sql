-- uses: stg_weather
SELECT date_key, extract(year FROM date_key) AS year, extract(month FROM date_key) AS month,
    extract(isodow FROM date_key) AS iso_dow, dayname(date_key) IN ('Saturday', 'Sunday') AS is_weekend,
    stg_weather.* EXCLUDE (weather_date),
    if(precip_mm < 0.5, 'dry', if(precip_mm >= 5, 'wet', 'drizzle')) AS precip_class
FROM (SELECT DATE '2019-01-01' + CAST(unnest(range(2192)) AS INTEGER) AS date_key)
LEFT JOIN stg_weather ON weather_date = date_key

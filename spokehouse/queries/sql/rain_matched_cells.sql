-- uses: daily_trips_weather
WITH sides AS (
    SELECT year, month, is_weekend, precip_class, count(*) AS n, avg(ln(trips)) AS level
    FROM daily_trips_weather GROUP BY ALL
)
SELECT year, month, is_weekend, wet.n AS n_wet, dry.n AS n_dry, wet.level AS wet_log, dry.level AS dry_log,
    least(wet.n, dry.n) AS weight
FROM sides wet JOIN sides dry USING (year, month, is_weekend)
WHERE wet.precip_class = 'wet' AND dry.precip_class = 'dry'

-- uses: hourly_profile
SELECT * EXCLUDE (year),
    (SELECT string_agg(year, ',' ORDER BY year) FROM (SELECT DISTINCT year FROM hourly_profile)) AS available_years
FROM hourly_profile
WHERE year = 2024

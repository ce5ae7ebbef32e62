-- uses: station_versions
SELECT * FROM (
    SELECT station_key, min(first_seen) AS first_seen, max(last_seen) AS last_seen, count(*) AS versions
    FROM station_versions WHERE area = 'Jersey City' GROUP BY ALL
)
WHERE strftime(first_seen, '%Y-%m') <= '2019-01' AND strftime(last_seen, '%Y-%m') >= '2024-12'

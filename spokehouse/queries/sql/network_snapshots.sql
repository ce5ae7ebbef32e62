-- uses: station_versions
WITH lives AS (
    SELECT max(area) FILTER (is_latest_version) AS area,
        date_trunc('month', min(first_seen)) AS opens, date_trunc('month', max(last_seen)) AS ends,
        list(date_trunc('month', first_seen)) FILTER (version_no > 1) AS changes
    FROM station_versions GROUP BY station_key
), grid AS (
    SELECT make_date(2019 + n // 12, 1 + n % 12, 1) AS month_start, unnest(['Jersey City', 'Hoboken', 'New York']) AS area
    FROM range(72) months (n)
)
SELECT month_start, area, count(*) FILTER (month_start BETWEEN opens AND ends) AS stations,
    count(*) FILTER (month_start = opens) AS opened,
    count(*) FILTER (month_start = ends AND month_start < DATE '2024-12-01') AS closed,
    CAST(ifnull(sum(len([1 FOR month IN changes IF month = month_start])), 0) AS BIGINT) AS id_changes
FROM grid LEFT JOIN lives USING (area)
GROUP BY month_start, area

-- uses: typed_rows
WITH months AS (
    SELECT bikeid, make_date(year(started_at), month(started_at), 1) AS month_start, count(*) AS trips,
        count(DISTINCT CAST(started_at AS DATE)) AS active_days,
        sum(if(duration_min BETWEEN 1 AND 1440, duration_min, 0)) AS riding_min
    FROM typed_rows
    WHERE system = 'legacy' AND bikeid <> '' AND started_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (back_in),
    CAST(greatest(date_diff('month', month_start, ifnull(back_in, DATE '2021-02-01')) - 1, 0) AS INTEGER)
        AS idle_months_after,
    back_in IS NULL AND idle_months_after >= 3 AS dropped_out
FROM (SELECT *, lead(month_start) OVER (PARTITION BY bikeid ORDER BY month_start) AS back_in FROM months)

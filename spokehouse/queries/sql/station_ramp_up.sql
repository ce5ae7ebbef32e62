-- uses: valid_trips, same_station_cohort
WITH openings AS (
    SELECT station_key, CAST(date_trunc('month', min(first_seen)) AS DATE) AS opened_month,
        date_diff('month', min(first_seen), least(max(last_seen), TIMESTAMP '2024-12-01')) AS months_seen
    FROM station_versions GROUP BY station_key HAVING min(first_seen) >= TIMESTAMP '2019-02-01'
), ages AS (
    SELECT *,
        (SELECT count(*) FROM valid_trips t WHERE t.month_start = a.month AND t.start_station_key = a.station_key) AS own,
        (SELECT count(*) FROM valid_trips t WHERE t.month_start = a.month
            AND t.start_station_key IN (SELECT station_key FROM same_station_cohort)) AS cohort
    FROM (
        SELECT *, CAST(opened_month + to_months(CAST(age AS INTEGER)) AS DATE) AS month
        FROM (SELECT *, unnest(range(1, 25)) AS age FROM openings)
    ) a
), second_years AS (
    SELECT station_key, sum(own) AS own, sum(cohort) AS cohort
    FROM ages WHERE age >= 13 AND months_seen >= 24 GROUP BY station_key HAVING sum(cohort) > 0
), settled AS (
    SELECT station_key, CAST(min(age) AS INTEGER) AS months_to_settle, min(month) AS settled_month
    FROM ages m JOIN second_years y USING (station_key)
    WHERE y.own > 0 AND m.cohort > 0 AND 10 * m.own * y.cohort >= 9 * y.own * m.cohort
    GROUP BY station_key
)
SELECT station_key, opened_month, own / cohort AS settled_level, months_to_settle, settled_month
FROM openings LEFT JOIN second_years USING (station_key) LEFT JOIN settled USING (station_key)

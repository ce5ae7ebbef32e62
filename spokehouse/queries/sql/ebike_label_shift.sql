-- uses: valid_trips
WITH months AS (
    SELECT month_start, count(*) AS trips, count(*) FILTER (bike_type = 'electric') AS electric_trips,
        100 * electric_trips / trips AS pct_electric
    FROM valid_trips GROUP BY month_start
), steps AS (
    SELECT this.*, this.pct_electric - prior.pct_electric AS change_points
    FROM months this LEFT JOIN months prior ON last_day(prior.month_start) + 1 = this.month_start
)
SELECT *, month_start IN (
    SELECT month_start FROM steps WHERE change_points IS NOT NULL ORDER BY abs(change_points) DESC, month_start LIMIT 1
) AS is_largest_step
FROM steps

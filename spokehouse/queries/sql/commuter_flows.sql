-- uses: peak_flows
WITH eligible AS (SELECT * FROM peak_flows WHERE is_public AND area <> 'New York' AND leaving + coming > 0),
extremes AS (
    (SELECT *, 'fills' AS morning_pattern FROM eligible WHERE coming > leaving ORDER BY leaving - coming, station_key LIMIT 6)
    UNION ALL
    (SELECT *, 'drains' FROM eligible WHERE coming <= leaving ORDER BY coming - leaving, station_key LIMIT 6)
)
SELECT station_name, area,
    round(10 * leaving / mornings) / 10 AS departures_per_weekday,
    round(10 * coming / mornings) / 10 AS arrivals_per_weekday,
    CAST(round(10 * (coming - leaving) / mornings) AS BIGINT) / 10 AS net_per_weekday,
    morning_pattern
FROM extremes

-- uses: daily_trips_weather, rain_matched_cells
WITH dry AS (
    SELECT *, 5 * CAST(floor(temp_max_c / 5) AS BIGINT) AS lowest FROM daily_trips_weather WHERE precip_class = 'dry'
), effects (comparison, effect, cells, days) AS (
    SELECT 'wet day (>= 5 mm) vs dry day', weighted_avg(wet_log - dry_log, weight), count(*), sum(n_wet)
    FROM rain_matched_cells
    UNION ALL
    SELECT format('dry day, max temp {} C, vs its month', if(lowest >= 0, format('{} to {}', lowest, lowest + 5), 'below 0')),
        avg(ln(trips) - usual), NULL, count(*)
    FROM dry NATURAL JOIN (SELECT year, month, is_weekend, avg(ln(trips)) AS usual FROM dry GROUP BY ALL)
    GROUP BY 1
)
SELECT comparison, round(exp(effect) * 100 - 100, 1) + 0 AS pct_change_in_trips, cells, CAST(days AS BIGINT) AS days
FROM effects

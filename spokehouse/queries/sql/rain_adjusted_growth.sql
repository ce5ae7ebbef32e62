-- uses: daily_trips_weather, rain_matched_cells
WITH years AS (
    SELECT year, CAST(sum(d.trips) AS BIGINT) AS trips, count(*) FILTER (precip_class = 'wet') AS wet_days,
        sum(d.trips / ifnull(if(precip_class = 'wet', wet_to_dry, 1), 1)) AS dry_trips
    FROM (SELECT *, (SELECT exp(weighted_avg(wet_log - dry_log, weight)) FROM rain_matched_cells) AS wet_to_dry
          FROM daily_trips_weather) d
    GROUP BY year
)
SELECT *, 100 * trips / min_by(trips, year) OVER () AS trips_index,
    100 * dry_trips / min_by(dry_trips, year) OVER () AS dry_trips_index
FROM years

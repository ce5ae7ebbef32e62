-- Medians are taken of whole hundredths of a minute and of whole metres, so halves are exact.
-- uses: valid_trips
WITH rides AS (
    SELECT year, rider_type = 'casual' AS casual, bike_type = 'electric' AS electric,
        round(duration_min * 100) AS ticks, if(is_round_trip, NULL, round(dock_distance_km * 1000)) AS metres
    FROM valid_trips
)
SELECT year, count(*) AS trips,
    round(1000 * count(nullif(casual, false)) / trips) / 10 AS pct_casual,
    round(1000 * count(nullif(electric, false)) / trips) / 10 AS pct_electric,
    round(median(if(electric, NULL, ticks)) / 10) / 10 AS median_min_classic,
    round(median(if(electric, ticks, NULL)) / 10) / 10 AS median_min_electric,
    round(median(if(electric, NULL, metres)) / 10) / 100 AS median_km_classic,
    round(median(if(electric, metres, NULL)) / 10) / 100 AS median_km_electric
FROM rides
GROUP BY year

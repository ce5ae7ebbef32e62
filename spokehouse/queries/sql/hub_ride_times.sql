-- uses: route_matrix, station_versions
WITH RECURSIVE best (node, minutes, legs) USING KEY (node) AS (
    (SELECT start_station_key, CAST(0 AS DOUBLE), 0 FROM valid_trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT end_station_key, least(min(best.minutes + median_minutes), known.minutes), least(min(best.legs + 1), known.legs)
    FROM best
    JOIN route_matrix ON start_station_key = best.node AND trips >= 3
    LEFT JOIN recurring.best known ON known.node = end_station_key
    GROUP BY end_station_key, known.minutes, known.legs
    HAVING (min(best.minutes + median_minutes) < known.minutes OR min(best.legs + 1) < known.legs) IS NOT FALSE
)
SELECT station_key, minutes, legs AS fewest_legs
FROM station_versions LEFT JOIN best ON node = station_key
WHERE version_no = 1

-- uses: stg_trips, fct_trips, valid_trips
SELECT system, staged, in_fact, dockless, unresolved_station, bad_duration, ifnull(sound, 0) AS valid
FROM (
    SELECT system, count(*) AS in_fact, count(nullif(is_dockless, false)) AS dockless,
        count(nullif(is_unresolved_station, false)) AS unresolved_station,
        count(nullif(is_bad_duration, false)) AS bad_duration
    FROM fct_trips GROUP BY ALL
)
JOIN (SELECT system, count(*) AS staged FROM stg_trips GROUP BY ALL) USING (system)
LEFT JOIN (SELECT system, count(*) AS sound FROM valid_trips GROUP BY ALL) USING (system)

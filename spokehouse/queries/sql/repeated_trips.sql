-- uses: typed_rows
SELECT system, started_at, ended_at, start_station_source_id, end_station_source_id, bikeid, count(*) AS trips
FROM typed_rows
WHERE copy_no = 1 AND duration_min IS NOT NULL AND start_station_source_id || end_station_source_id IS NOT NULL
GROUP BY ALL
HAVING trips > 1

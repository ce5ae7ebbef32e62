-- uses: station_versions
WITH named AS (
    SELECT *, trim(regexp_replace(lower(station_name), ' +', ' ', 'g'), ' ') AS name_key
    FROM station_versions WHERE station_name IS NOT NULL
), spread AS (
    SELECT name_key, 12742000 * asin(sqrt(max(sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2))) AS max_distance_m
    FROM named a JOIN named b USING (name_key) WHERE a.station_key < b.station_key GROUP BY ALL
)
SELECT name_key, count(DISTINCT station_key) AS stations, count(*) AS versions,
    string_agg(source_id, ',' ORDER BY source_id) AS source_ids, max_distance_m
FROM named JOIN spread USING (name_key)
GROUP BY ALL

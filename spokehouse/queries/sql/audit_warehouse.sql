-- uses: stg_trips, fct_trips
WITH checks (check_name, checked, violations) AS (
    SELECT 'trips_conserved', count(*), abs(count(*) - (SELECT count(*) FROM fct_trips)) FROM stg_trips
    UNION ALL
    SELECT 'trip_id_unique', count(*), count(*) - count(DISTINCT trip_id) FROM fct_trips
    UNION ALL
    SELECT 'versions_disjoint', count(*), count(*) FILTER (one.valid_to > two.valid_from AND two.valid_to > one.valid_from)
    FROM station_versions one JOIN station_versions two USING (station_key)
    WHERE one.version_no < two.version_no
    UNION ALL
    SELECT 'orphans_flagged', count(*), count(nullif(is_dockless OR is_unresolved_station, true))
    FROM fct_trips WHERE start_station_sk IS NULL
)
SELECT *, violations = 0 AS passed FROM checks

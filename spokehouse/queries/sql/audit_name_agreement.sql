-- uses: id_changes
SELECT count(*) AS linked, count(if(earlier.station_name = later.station_name, 1, NULL)) AS same_name,
    same_name / nullif(linked, 0) AS agreement, linked >= 45 AND 10 * same_name >= 9 * linked AS passed
FROM id_changes
WHERE (earlier.system, later.system) = ('legacy', 'current')

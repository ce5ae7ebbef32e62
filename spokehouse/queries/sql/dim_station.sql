-- uses: station_versions
SELECT * EXCLUDE (root_id) REPLACE (
    strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to)
FROM station_versions

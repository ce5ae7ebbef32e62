-- uses: legacy_rows
SELECT source_file, count(off_by) AS compared, count(*) FILTER (off_by BETWEEN 3599 AND 3601) AS an_hour_off,
    count(*) FILTER (off_by > 1) - an_hour_off AS other_mismatches, max(off_by) AS max_error_s
FROM (
    SELECT source_file, abs(
        try_cast(regexp_extract(tripduration, '^-?\d+(\.\d+)?$') AS DOUBLE)
        + epoch(try_cast(starttime[1:19] AS TIMESTAMP)) - epoch(try_cast(stoptime[1:19] AS TIMESTAMP))) AS off_by
    FROM legacy_rows WHERE NOT is_malformed
)
GROUP BY source_file

-- uses: keyed_rows, valid_trips
WITH files AS (
    SELECT 'legacy' AS system, source_file, count(*) AS raw_rows FROM trips_legacy GROUP BY source_file
    UNION ALL
    SELECT 'current', source_file, count(*) FROM trips_current GROUP BY source_file
)
SELECT system, source_file, raw_rows, raw_rows - count(copy_no) AS malformed_rows,
    count(*) FILTER (copy_no > 1) AS dropped_copies, count(*) FILTER (copy_no = 1) AS staged_rows,
    count(*) FILTER (copy_no = 1 AND strftime(date_key, '%Y%m') < file_month) AS late_rows,
    count(*) FILTER (copy_no = 1 AND strftime(date_key, '%Y%m') > file_month) AS early_rows,
    ifnull(sound, 0) AS valid_rows
FROM (SELECT *, nullif(regexp_extract(source_file, 'JC-(\d{6})', 1), '') AS file_month FROM files)
LEFT JOIN keyed_rows USING (system, source_file)
LEFT JOIN (SELECT system, source_file, count(*) AS sound FROM valid_trips GROUP BY ALL) USING (system, source_file)
GROUP BY system, source_file, raw_rows, sound

-- uses: raw_values_checked
SELECT system, source_file, column_name, value AS bad_value, count(*) AS occurrences
FROM raw_values_checked
WHERE NOT is_sound
GROUP BY ALL

-- uses: typed_rows
WITH remaining AS (
    SELECT * FROM typed_rows
    WHERE regexp_extract(source_file, 'JC-(\d{6})', 1) NOT LIKE '%05'
    QUALIFY copy_no = min(copy_no) OVER (PARTITION BY system, trip_id)
)
SELECT was.system, was.trip_id,
    CASE WHEN kept.copy_no = 1 THEN 'kept' WHEN kept.copy_no > 1 THEN 'replaced' ELSE 'removed' END AS change,
    was.source_file AS old_source_file, kept.source_file AS new_source_file,
    kept.started_at, kept.ended_at, kept.start_station_source_id, kept.end_station_source_id
FROM typed_rows was
LEFT JOIN remaining kept ON kept.system = was.system AND kept.trip_id IS NOT DISTINCT FROM was.trip_id
WHERE was.copy_no = 1

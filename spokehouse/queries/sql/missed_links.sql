-- uses: station_versions
WITH named AS (SELECT *, trim(regexp_replace(lower(station_name), ' +', ' ', 'g'), ' ') AS name_key FROM station_versions)
SELECT a.source_id AS pred_id, b.source_id AS succ_id, name_key,
    12742000 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2)) AS distance_m,
    CAST(b.first_seen AS DATE) - CAST(a.last_seen AS DATE) AS gap_days,
    CASE WHEN b.first_seen <= a.last_seen THEN 'overlap'
        WHEN epoch_us(b.first_seen) - epoch_us(a.last_seen) > 60 * 86400000000 THEN 'long_gap'
        WHEN distance_m > 150 OR abs(a.lng - b.lng) >= 0.003 THEN 'too_far'
        ELSE 'lost_to_rival' END AS obstacle
FROM named a JOIN named b USING (name_key)
WHERE a.is_latest_version AND b.version_no = 1 AND a.first_seen < b.first_seen AND distance_m <= 500
QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY distance_m, abs(gap_days), succ_id) = 1

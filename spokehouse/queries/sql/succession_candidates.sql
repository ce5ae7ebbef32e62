-- uses: nearby_ids
SELECT a.source_id AS pred_id, b.source_id AS succ_id, metres AS distance_m, gap_days
FROM nearby_ids
WHERE metres <= 150 AND gap_us BETWEEN 1 AND 60 * 86400000000
    AND abs(a.lat - b.lat) < 0.002 AND abs(a.lng - b.lng) < 0.003

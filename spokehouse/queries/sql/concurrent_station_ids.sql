-- uses: nearby_ids
SELECT a.source_id AS id_a, b.source_id AS id_b, metres AS distance_m,
    greatest(a.first_seen, b.first_seen) AS overlap_from, least(a.last_seen, b.last_seen) AS overlap_to,
    (a.station_name = b.station_name) IS TRUE AS same_name
FROM nearby_ids
WHERE metres <= 150 AND a.source_id < b.source_id AND a.first_seen <= b.last_seen AND b.first_seen <= a.last_seen

-- The station dimension with typed bounds and each station's first id.
-- uses: station_chains
SELECT
    (SELECT count(*) FROM station_chains o WHERE o.root_id < c.root_id) + c.version_no AS station_sk,
    (SELECT count(*) FROM station_chains o WHERE o.root_id <= c.root_id AND o.version_no = 1) AS station_key,
    c.version_no, id.source_id, id.system, id.station_name, id.area, id.is_public,
    CAST(round(CAST(id.lat AS DECIMAL(18, 11)), 6) AS DOUBLE) AS lat,
    CAST(round(CAST(id.lng AS DECIMAL(18, 11)), 6) AS DOUBLE) AS lng,
    round(incoming.distance_m) AS moved_m_from_previous,
    id.first_seen, id.last_seen, id.endpoint_events,
    if(incoming.pred_id IS NULL, make_timestamp(1900, 1, 1, 0, 0, 0), id.first_seen) AS valid_from,
    ifnull(heir.first_seen, make_timestamp(9999, 12, 31, 0, 0, 0)) AS valid_to,
    c.version_no = c.chain_length AS is_latest_version,
    c.root_id
FROM station_chains c
JOIN placeable_ids id ON id.source_id = c.source_id
LEFT JOIN station_links incoming ON incoming.succ_id = c.source_id
LEFT JOIN station_links outgoing ON outgoing.pred_id = c.source_id
LEFT JOIN placeable_ids heir ON heir.source_id = outgoing.succ_id

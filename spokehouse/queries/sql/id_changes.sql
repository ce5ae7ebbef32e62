-- Each link with the versions on both its sides.
-- uses: station_links, station_versions
SELECT earlier, later, gap_days
FROM station_links
JOIN station_versions earlier ON earlier.source_id = pred_id
JOIN station_versions later ON later.source_id = succ_id

-- uses: station_sources
SELECT * FROM station_sources WHERE lat IS NOT NULL AND endpoint_events > 9

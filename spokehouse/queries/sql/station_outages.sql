-- uses: keyed_outages
SELECT * EXCLUDE (station_key) FROM keyed_outages

-- uses: like_for_like_growth
SELECT year,
    unnest(['All trips in the files', 'Jersey City stations', 'Same ' || n_same_stations || ' stations (like-for-like)'])
        AS measure,
    unnest([all_trips_index, jersey_city_index, same_stations_index]) AS index_value
FROM like_for_like_growth

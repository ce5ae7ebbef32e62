-- uses: like_for_like_growth, weather_effect
SELECT all_trips_index, jersey_city_index, same_stations_index, pct_change_in_trips AS rain_pct,
    (all_trips_index + 200 > 3 * same_stations_index AND jersey_city_index > same_stations_index) IS TRUE AS growth_holds,
    (abs(pct_change_in_trips + 32.5) < 12.5) IS TRUE AS rain_holds
FROM weather_effect LEFT JOIN like_for_like_growth ON year = 2024
WHERE comparison LIKE 'wet%'

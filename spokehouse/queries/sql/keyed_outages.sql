-- uses: active_station_days
SELECT last.station_key, last.station_name, last.date_key + 1 AS dark_from, next.date_key - 1 AS dark_to,
    next.date_key - last.date_key - 1 AS days_dark
FROM active_station_days last
ASOF JOIN active_station_days next ON last.station_key = next.station_key AND last.date_key < next.date_key
WHERE days_dark > 13

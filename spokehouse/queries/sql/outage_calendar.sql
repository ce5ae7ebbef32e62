-- uses: keyed_outages
WITH service AS (SELECT min(date_key) AS opens, max(date_key) AS closes FROM active_station_days GROUP BY station_key)
SELECT *, dark / nullif(in_service, 0) AS dark_share
FROM (
    SELECT day AS date_key,
        (SELECT count(*) FROM service WHERE day BETWEEN opens AND closes) AS in_service,
        (SELECT count(*) FROM active_station_days a WHERE a.date_key = day) AS active,
        (SELECT count(*) FROM keyed_outages WHERE day BETWEEN dark_from AND dark_to) AS dark,
        (SELECT count(*) FROM keyed_outages WHERE day = dark_from) AS went_dark
    FROM (SELECT DATE '2019-01-01' + CAST(unnest(range(2192)) AS INTEGER) AS day)
)

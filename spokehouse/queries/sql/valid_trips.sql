-- uses: keyed_rows
SELECT *, year(date_key) AS year, hour(started_at) AS hour,
    if(isodow(date_key) > 5, 'Weekend', 'Weekday') AS day_type,
    make_date(year(date_key), month(date_key), 1) AS month_start
FROM keyed_rows
WHERE copy_no = 1 AND is_dockless IS FALSE AND is_unresolved_station IS FALSE AND is_bad_duration IS FALSE

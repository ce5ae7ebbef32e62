WITH answers AS (
    SELECT response_id, json_extract(body, '$.daily.time[*]') AS days,
        [json_extract(body, '$.daily.' || name) FOR name IN [
            'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum', 'snowfall_sum', 'wind_speed_10m_max'
        ]] AS series
    FROM (SELECT response_id, if(json_valid(body), body, '{}') AS body FROM weather_responses)
), usable AS (
    SELECT response_id, days, CAST(series AS DOUBLE[][]) AS measures
    FROM answers
    WHERE [day FOR day IN days IF (regexp_full_match(day, '"\d{4}-\d\d-\d\d"')
                                   AND try_cast(trim(day, '"') AS DATE) >= DATE '0001-01-01') IS NOT TRUE] = []
        AND [one FOR one IN series IF json_type(one) <> 'NULL' AND (
            json_array_length(one) < len(days) OR NOT regexp_full_match(one, '\[([-+.,0-9eE]|null)*\]'))] = []
)
SELECT response_id, n AS position, CAST(trim(days[n], '"') AS DATE) AS obs_date,
    measures[1][n] AS temperature_2m_max, measures[2][n] AS temperature_2m_min, measures[3][n] AS precipitation_sum,
    measures[4][n] AS snowfall_sum, measures[5][n] AS wind_speed_10m_max
FROM (SELECT *, generate_subscripts(days, 1) AS n FROM usable)

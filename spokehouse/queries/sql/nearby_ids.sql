-- All ordered pairs of placeable ids within 300 m, each id with itself included.
-- uses: placeable_ids
SELECT a, b, 12742000 * atan2(sqrt(h), sqrt(1 - h)) AS metres,
    epoch_us(b.first_seen) - epoch_us(a.last_seen) AS gap_us,
    CAST(b.first_seen AS DATE) - CAST(a.last_seen AS DATE) AS gap_days
FROM (
    SELECT a, b, sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2 AS h
    FROM placeable_ids a JOIN placeable_ids b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
)
WHERE metres <= 300

WITH RECURSIVE bands(band) AS (
    SELECT unnest(['far_above', 'above', 'slightly_below', 'below', 'far_below'])
), moves AS MATERIALIZED (
    SELECT band, coalesce(to_band, band) AS next_band, coalesce(sum(entities), 1) AS entities
    FROM bands LEFT JOIN {{band_transitions}} ON from_band = band
    GROUP BY ALL
), chances AS MATERIALIZED (
    SELECT band, next_band, entities / sum(entities) OVER (PARTITION BY band) AS chance FROM moves
), starts AS MATERIALIZED (
    SELECT coalesce(area, 'unknown') AS area, max(year) AS year, arg_max(band, year) AS band
    FROM {{yearly_verdicts}}
    GROUP BY entity_id, area
), walk(area, year, band, mass) AS (
    SELECT area, year, band, 1::DOUBLE FROM starts
    UNION ALL
    SELECT area, year + 1, next_band, sum(mass * chance)
    FROM walk JOIN chances USING (band)
    WHERE year < 2030
    GROUP BY ALL
)
SELECT a.area, b.band,
       (SELECT count(*) FROM starts s WHERE s.area = a.area AND s.band = b.band) AS entities_now,
       coalesce(sum(mass), 0) AS expected_2030
FROM (SELECT DISTINCT area FROM starts) a
CROSS JOIN bands b
LEFT JOIN walk w ON w.area = a.area AND w.band = b.band AND w.year = 2030
GROUP BY a.area, b.band

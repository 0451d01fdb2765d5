WITH published AS (
    SELECT year, area, segment_code, max(observed_rate) AS published_rate
    FROM {{silver_area_result}}
    WHERE observed_rate BETWEEN 0 AND 100
    GROUP BY ALL
), entities AS (
    SELECT year, area, segment_code, count(*) AS n,
           avg(rate) AS entity_mean, min(rate) AS entity_min, max(rate) AS entity_max
    FROM {{gold_entity_indicator}}
    WHERE rate BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT year, area, segment_code, published_rate, coalesce(n, 0) AS entity_rows,
       entity_mean, entity_min, entity_max,
       CASE WHEN published_rate IS NULL THEN 'not_published'
            WHEN n IS NULL THEN 'no_entities'
            WHEN published_rate BETWEEN entity_min AND entity_max THEN 'plausible'
            ELSE 'outside' END AS verdict
FROM published FULL JOIN entities USING (year, area, segment_code)
WHERE year IS NOT NULL AND area IS NOT NULL AND segment_code IN (2, 3, 5)

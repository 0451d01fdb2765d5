WITH targets AS (
    SELECT year, entity_id, true AS has_target,
           max(list_extract([*COLUMNS('^target_')], year - 2023)) FILTER (year >= 2024)
               AS year_target
    FROM {{silver_entity_target}}
    WHERE segment_code = 3
    GROUP BY year, entity_id
)
SELECT year, entity_id, area, rate, published_at, year_target,
       round_even((rate - year_target) * 100, 0) / 100 + 0 AS gap,
       CASE WHEN has_target IS NULL THEN 'no_target'
            WHEN year < 2024 THEN 'before_trajectory'
            WHEN year_target IS NULL THEN 'year_target_missing'
            WHEN gap >= 0 THEN 'met'
            ELSE 'below' END AS status,
       CASE WHEN gap IS NULL THEN 'not_comparable'
            WHEN gap >= 10 THEN 'far_above'
            WHEN gap >= 0 THEN 'above'
            WHEN gap >= -10 THEN 'slightly_below'
            WHEN gap >= -25 THEN 'below'
            ELSE 'far_below' END AS band
FROM {{latest_updates}} LEFT JOIN targets USING (year, entity_id)
WHERE segment_code = 3

-- Both integrated tables as one, each under the name of its result table.
WITH silver AS MATERIALIZED {{typed_rows}},
joined AS (
    SELECT r.table_name, r.year, r.entity_id, r.area, r.place, r.grade, r.segment_code,
           r.rate AS observed_rate, r.mean_score,
           r.level_0, r.level_1, r.level_2, r.level_3, r.level_4, r.level_5, r.level_6, r.level_7,
           r.level_8, r.segment_name, t.rate AS reference_rate,
           t.target_2024, t.target_2025, t.target_2026, t.target_2027, t.target_2028,
           t.target_2029, t.target_2030, t.participation, t.attainment_level,
           t.table_name IS NOT NULL AS has_target
    FROM silver r
    LEFT JOIN silver t
      ON t.table_name = replace(r.table_name, 'result', 'target')
     AND t.segment_code = r.segment_code
     AND t.year IS NOT DISTINCT FROM r.year
     AND t.place IS NOT DISTINCT FROM r.place
    WHERE (r.table_name = 'entity_result' AND r.segment_code = 3)
       OR (r.table_name = 'area_result' AND r.segment_code = 5)
)
SELECT *,
       if(year >= 2024, list_extract([*COLUMNS('^target_')], year - 2023), NULL) AS year_target,
       round_even((observed_rate - year_target) * 100, 0) / 100 + 0 AS gap,
       CASE WHEN NOT has_target THEN 'no_target'
            WHEN year < 2024 THEN 'before_trajectory'
            WHEN year >= 2024 AND year_target IS NULL THEN 'year_target_missing'
            WHEN gap >= 0 THEN 'met'
            WHEN gap < 0 THEN 'below'
            ELSE 'unclassified' END AS status
FROM joined

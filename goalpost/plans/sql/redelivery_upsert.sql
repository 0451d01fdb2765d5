WITH winners AS MATERIALIZED (
    SELECT year, entity_id, grade, segment_code, rate AS observed_rate, mean_score,
           COLUMNS('^level_'), delivery_file
    FROM {{typed_records}}
    WHERE year IS NOT NULL AND entity_id IS NOT NULL AND grade IS NOT NULL AND segment_code <> -1
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY year, entity_id, grade, segment_code)
), stored AS MATERIALIZED {{silver_entity_result}},
compared AS (
    SELECT year, entity_id, grade, segment_code,
           bool_and(s.observed_rate IS NOT DISTINCT FROM w.observed_rate
                    AND s.mean_score IS NOT DISTINCT FROM w.mean_score) AS same
    FROM winners w JOIN stored s USING (year, entity_id, grade, segment_code)
    GROUP BY ALL
)
SELECT * EXCLUDE (segment_name), 'kept' AS action, NULL::VARCHAR AS delivery_file
FROM stored ANTI JOIN winners USING (year, entity_id, grade, segment_code)
UNION ALL BY NAME
SELECT * EXCLUDE (same),
       CASE same WHEN true THEN 'confirmed' WHEN false THEN 'updated' ELSE 'inserted' END AS action
FROM winners LEFT JOIN compared USING (year, entity_id, grade, segment_code)

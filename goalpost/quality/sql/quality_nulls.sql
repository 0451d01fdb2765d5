WITH required AS (
    SELECT table_name, unnest(column_names) AS column_name
    FROM (VALUES
        ('entity_result', ['year', 'entity_id', 'segment_code', 'observed_rate', 'mean_score']),
        ('area_result', ['year', 'area', 'segment_code', 'observed_rate', 'mean_score']),
        ('entity_target', ['year', 'entity_id', 'segment_code']),
        ('area_target', ['year', 'area', 'segment_code'])
    ) AS tables(table_name, column_names)
), silver AS (
    SELECT table_name, year, entity_id, area, segment_code, rate AS observed_rate, mean_score
    FROM {{typed_rows}}
), counts AS (
    SELECT r.table_name, column_name, count(s.table_name) AS null_rows
    FROM required r
    LEFT JOIN silver s ON s.table_name = r.table_name AND (to_json(s) ->> column_name) IS NULL
    GROUP BY ALL
)
SELECT concat_ws('.', table_name, column_name, 'not_null') AS test, 'ERROR' AS severity,
       null_rows = 0 AS passed, null_rows::DOUBLE AS observed
FROM counts
UNION ALL
SELECT 'entity_result.level_0.null_share', 'WARN', true, 100 * avg((level_0 IS NULL)::INT)
FROM {{silver_entity_result}}
WHERE year = 2023

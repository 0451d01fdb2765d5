WITH keyed AS (
    SELECT table_name, (year, place, grade, segment_code) AS key FROM {{typed_rows}}
    UNION ALL
    SELECT replace(table_name, 'result', 'integrated'), (year, place, 0, segment_code)
    FROM {{integrated_rows}}
)
SELECT table_name || '.unique' AS test, 'ERROR' AS severity,
       count(key) = count(DISTINCT key) AS passed,
       (count(key) - count(DISTINCT key))::DOUBLE AS observed
FROM unnest(['entity_result', 'area_result', 'entity_target', 'area_target', 'national_target',
             'entity_integrated', 'area_integrated']) AS tables(table_name)
LEFT JOIN keyed USING (table_name)
GROUP BY table_name

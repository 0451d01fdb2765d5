WITH outside AS (
    SELECT table_name,
           count(*) FILTER (rate NOT BETWEEN 0 AND 100) AS rate_range,
           count(*) FILTER (mean_score NOT BETWEEN 500 AND 1000) AS score_range
    FROM unnest(['entity_result', 'area_result']) AS tables(table_name)
    LEFT JOIN {{typed_rows}} USING (table_name)
    GROUP BY table_name
)
SELECT table_name || '.' || scale AS test, 'ERROR' AS severity, offending = 0 AS passed,
       offending::DOUBLE AS observed
FROM (UNPIVOT outside ON rate_range, score_range INTO NAME scale VALUE offending)
UNION ALL
SELECT 'entity_ceiling', 'ERROR', count(DISTINCT entity_id) <= 5570, count(DISTINCT entity_id)
FROM {{silver_entity_result}}

-- What a batch run writes. The statement that uses it defines settings(entity_ceiling).
WITH gate AS (
    SELECT count(*) FILTER (severity = 'ERROR') AS failed_errors,
           count(*) FILTER (severity = 'WARN') AS failed_warnings
    FROM {{quality_report}}, settings
    WHERE NOT if(test = 'entity_ceiling', observed <= entity_ceiling, passed)
), counts(layer, table_name, row_count) AS (
    SELECT unnest(['bronze', 'silver']), table_name, row_count FROM {{silver_standardize_sources}}
    UNION ALL SELECT 'silver', table_name, row_count FROM {{silver_integrate_levels}}
    UNION ALL SELECT 'gold', mart, row_count FROM {{gold_build_marts}}
)
SELECT layer, table_name,
       if(layer = 'gold' AND failed_errors > 0, 'blocked', 'written') AS state,
       if(state = 'blocked', NULL, row_count) AS row_count,
       failed_errors, failed_warnings
FROM counts, gate

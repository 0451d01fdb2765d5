WITH result AS MATERIALIZED {{silver_entity_result}}
SELECT test, severity, offending = 0 AS passed, offending::DOUBLE AS observed
FROM (
    SELECT 'id_length', 'ERROR', count(*) FROM result WHERE length(entity_id) <> 7
    UNION ALL
    SELECT 'id_digits', 'ERROR', count(*) FROM result WHERE NOT regexp_full_match(entity_id, '\d+')
    UNION ALL
    SELECT 'known_segments', 'ERROR', count(*) FROM result WHERE segment_code = -1
    UNION ALL
    SELECT 'entities_have_target', 'WARN', count(*) FROM {{entity_integrated}} WHERE NOT has_target
) AS checks(test, severity, offending)

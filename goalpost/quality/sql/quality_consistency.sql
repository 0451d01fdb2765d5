SELECT 'area_result_coverage' AS test, 'WARN' AS severity, count(DISTINCT area) = 27 AS passed,
       count(DISTINCT area)::DOUBLE AS observed
FROM {{silver_area_result}}
UNION ALL
SELECT 'area_target_coverage', 'ERROR', count(DISTINCT area) = 27, count(DISTINCT area)
FROM {{silver_area_target}}
UNION ALL
SELECT 'public_between_parts', 'ERROR', count(*) FILTER (NOT coherent) = 0,
       count(*) FILTER (NOT coherent)
FROM {{segment_rate_pivot}}
HAVING count(rate_state) > 0 AND count(rate_municipal) > 0 AND count(rate_public) > 0
UNION ALL
SELECT 'reference_matches_result', 'WARN', count(*) = 0, count(*)
FROM {{reference_rate_divergences}}

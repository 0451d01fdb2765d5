SELECT mart, count(*) AS row_count,
       mart IN ('entity_indicator', 'target_vs_result') AS partitioned,
       if(partitioned, count(DISTINCT [year]), NULL) AS year_partitions,
       count(*) - count(area) AS unplaced_rows
FROM (
    SELECT 'entity_indicator' AS mart, year, area FROM {{gold_entity_indicator}}
    UNION ALL SELECT 'area_indicator', year, area FROM {{gold_area_indicator}}
    UNION ALL SELECT 'target_vs_result', year, area FROM {{gold_target_vs_result}}
    UNION ALL SELECT 'period_evolution', NULL, area FROM {{gold_period_evolution}}
)
GROUP BY mart

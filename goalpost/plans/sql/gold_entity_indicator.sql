SELECT year, entity_id, area, area_name, region, segment_code, segment_name,
       observed_rate AS rate, mean_score, mean_score >= 743 AS above_cutoff, COLUMNS('^level_')
FROM {{silver_entity_result}}
LEFT JOIN {{areas}} ON area_code = entity_id[:2]

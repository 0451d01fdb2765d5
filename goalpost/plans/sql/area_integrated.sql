SELECT * EXCLUDE (table_name, entity_id, place, attainment_level)
FROM {{integrated_rows}}
WHERE table_name = 'area_result'

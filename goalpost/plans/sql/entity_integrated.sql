SELECT * EXCLUDE (table_name, area, place)
FROM {{integrated_rows}}
WHERE table_name = 'entity_result'

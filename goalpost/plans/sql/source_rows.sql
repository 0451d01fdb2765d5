-- The five all-text sources as one table. Only re-delivered rows have a delivery_no.
SELECT 'entity_result' AS table_name, * FROM raw_entity_result
UNION ALL BY NAME SELECT 'area_result' AS table_name, * FROM raw_area_result
UNION ALL BY NAME SELECT 'entity_target' AS table_name, * FROM raw_entity_target
UNION ALL BY NAME SELECT 'area_target' AS table_name, * FROM raw_area_target
UNION ALL BY NAME SELECT 'national_target' AS table_name, * FROM raw_national_target
UNION ALL BY NAME SELECT NULL::VARCHAR AS delivery_no WHERE false

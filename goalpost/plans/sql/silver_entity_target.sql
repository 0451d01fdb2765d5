SELECT year, entity_id, segment_code, rate AS reference_rate, COLUMNS('^target_'),
       attainment_level, participation, segment_name
FROM {{typed_rows}}
WHERE table_name = 'entity_target'

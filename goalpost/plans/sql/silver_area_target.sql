SELECT year, area, segment_code, rate AS reference_rate, COLUMNS('^target_'),
       participation, segment_name
FROM {{typed_rows}}
WHERE table_name = 'area_target'

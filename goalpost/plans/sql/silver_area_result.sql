SELECT year, area, grade, segment_code, rate AS observed_rate, mean_score,
       COLUMNS('^level_'), segment_name
FROM {{typed_rows}}
WHERE table_name = 'area_result'

SELECT table_name,
       count(*) AS row_count,
       CASE table_name WHEN 'entity_target' THEN 16 WHEN 'area_target' THEN 15
                       WHEN 'national_target' THEN 14 ELSE 18 END::BIGINT AS column_count,
       count(*) - count(DISTINCT (year, place, grade, segment_code)) AS surplus_rows,
       count(*) FILTER (segment_code = -1) AS unknown_segment_rows
FROM {{typed_rows}}
GROUP BY table_name

SELECT file_name AS delivery_file, no AS record_no, 'too_many_cells' AS reason
FROM {{file_records}}
WHERE overlong
UNION ALL
SELECT delivery_file, record_no,
       CASE WHEN year IS NULL THEN 'null_year'
            WHEN entity_id IS NULL THEN 'null_entity_id'
            WHEN grade IS NULL THEN 'null_grade'
            WHEN segment_code = -1 THEN 'unknown_segment' END AS reason
FROM {{typed_records}}
WHERE reason IS NOT NULL

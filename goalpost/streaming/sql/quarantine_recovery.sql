WITH lenient AS (
    SELECT line_offset, outcome AS reason,
           lpad(nullif(regexp_extract(event ->> 'id_municipio',
                                      '^[\t-\r\x85\pZ]*(\d{1,7})[\t-\r\x85\pZ]*$', 1), ''), 7, '0')
               AS id,
           TRY_CAST(regexp_extract(
               replace(event ->> 'taxa_alfabetizacao', ',', '.'),
               '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
               AS DOUBLE) AS number
    FROM {{judged_lines}}
    WHERE outcome IN ('bad_entity_id', 'bad_rate')
)
SELECT line_offset, reason,
       if(area_code IS NULL, NULL, id) AS entity_id,
       if(number BETWEEN 0 AND 100, number, NULL) AS rate,
       entity_id IS NOT NULL AND rate IS NOT NULL AS recovered
FROM lenient LEFT JOIN {{areas}} ON area_code = id[:2]

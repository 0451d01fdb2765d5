WITH cells AS (
    SELECT 'entity_result' AS table_name, *
    FROM raw_entity_result UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'area_result', *
    FROM raw_area_result UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'entity_target', *
    FROM raw_entity_target UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'area_target', *
    FROM raw_area_target UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'national_target', *
    FROM raw_national_target UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name, column_name,
           coalesce(cell, '') IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL',
                                  'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
                                  '1.#QNAN', '-1.#QNAN') AS missing,
           TRY_CAST(regexp_extract(
               cell, '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1)
               AS DOUBLE) AS number,
           CASE WHEN column_name IN ('ano', 'serie') THEN TRY_CAST(number AS BIGINT) = number
                ELSE isfinite(number) END AS readable
    FROM cells
    WHERE column_name NOT IN ('id_municipio', 'sigla_uf', 'rede')
)
SELECT table_name, column_name,
       count(*) FILTER (missing) AS missing_cells,
       count(*) FILTER (readable) AS readable_cells,
       count(*) - missing_cells - readable_cells AS lost_cells,
       min(number) FILTER (readable) AS min_value,
       max(number) FILTER (readable) AS max_value
FROM typed
GROUP BY table_name, column_name

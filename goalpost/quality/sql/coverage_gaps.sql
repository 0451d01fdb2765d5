WITH present AS MATERIALIZED (
    SELECT DISTINCT split_part(table_name, '_', 1) AS level, split_part(table_name, '_', 2) AS side,
           place, year
    FROM {{typed_rows}}
    WHERE year IS NOT NULL AND place IS NOT NULL
      AND ((level = 'entity' AND segment_code = 3) OR (level = 'area' AND segment_code = 5))
), one_sided AS (
    SELECT level, place, year, if(min(side) = 'result', 'target', 'result') AS lacking
    FROM present
    GROUP BY level, place, year
    HAVING count(*) = 1
)
SELECT level, place, lacking, count(*) AS years_affected,
       min(year) AS first_year, max(year) AS last_year,
       NOT EXISTS (FROM present p WHERE p.level = o.level AND p.place = o.place AND side = lacking)
           AS in_all_years
FROM one_sided o
GROUP BY level, place, lacking

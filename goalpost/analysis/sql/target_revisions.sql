WITH stated AS (
    SELECT replace(split_part(table_name, '_', 1), 'national', 'nation') AS level, place,
           column_name[-4:]::BIGINT AS target_year, year, max(target) AS new_target
    FROM (UNPIVOT {{typed_rows}} ON COLUMNS('^target_') INTO NAME column_name VALUE target)
    WHERE year IS NOT NULL AND place IS NOT NULL AND segment_code = if(level = 'entity', 3, 5)
    GROUP BY ALL
)
SELECT level, place, target_year, year,
       lag(year) OVER by_year AS previous_year,
       lag(new_target) OVER by_year AS old_target,
       new_target, year > target_year AS retroactive
FROM stated
WINDOW by_year AS (PARTITION BY level, place, target_year ORDER BY year)
QUALIFY old_target <> new_target

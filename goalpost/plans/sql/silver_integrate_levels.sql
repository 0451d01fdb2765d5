WITH integrated AS MATERIALIZED {{integrated_rows}},
unserved AS (
    SELECT replace(table_name, 'target', 'result') AS table_name, place
    FROM {{typed_rows}}
    WHERE table_name LIKE '%target'
    EXCEPT
    SELECT table_name, place FROM integrated
)
SELECT replace(i.table_name, 'result', 'integrated') AS table_name,
       count(*) AS row_count,
       count(*) FILTER (NOT has_target) AS no_target_rows,
       count(*) FILTER (status IN ('met', 'below', 'unclassified')) AS comparable_rows,
       100 * avg((status = 'met')::INT) FILTER (status IN ('met', 'below')) AS attainment_pct,
       count(DISTINCT place) AS places,
       (SELECT count(u.place) FROM unserved u WHERE u.table_name = i.table_name)
           AS places_without_result
FROM integrated i
GROUP BY i.table_name

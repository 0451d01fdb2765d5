WITH counts AS (
    SELECT table_name, year, place,
           count(*) - count(DISTINCT segment_code) AS duplicate_key,
           count(*) FILTER (
               (table_name <> 'national_target' AND (year IS NULL OR place IS NULL))
               OR (table_name LIKE '%result' AND (rate IS NULL OR mean_score IS NULL))
           ) AS null_required,
           count(*) FILTER (table_name = 'entity_result' AND NOT regexp_full_match(place, '\d{7}'))
               AS bad_id,
           count(*) FILTER (table_name = 'entity_result' AND segment_code = -1) AS unknown_segment,
           count(*) FILTER (
               table_name LIKE '%result'
               AND (rate NOT BETWEEN 0 AND 100 OR mean_score NOT BETWEEN 500 AND 1000)
           ) AS out_of_range
    FROM {{typed_rows}}
    GROUP BY table_name, year, place
)
SELECT *
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, year, place)) INTO NAME rule VALUE offences)
WHERE offences > 0
UNION ALL
SELECT 'entity_result', year, entity_id, 'pool_outside', 1
FROM {{segment_rate_pivot}}
WHERE NOT coherent

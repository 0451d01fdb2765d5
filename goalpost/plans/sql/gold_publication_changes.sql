WITH old AS MATERIALIZED (FROM {{gold_target_vs_result}}),
new AS MATERIALIZED (FROM {{gold_incremental_refresh}}),
changed AS (
    SELECT year, entity_id FROM (FROM old EXCEPT ALL FROM new)
    UNION
    SELECT year, entity_id FROM (FROM new EXCEPT ALL FROM old)
), best AS (
    SELECT *, count(*) OVER (PARTITION BY is_new, year, entity_id) AS row_count
    FROM (SELECT false AS is_new, * FROM old UNION ALL SELECT true, * FROM new)
    QUALIFY row_number() OVER (
        PARTITION BY is_new, year, entity_id ORDER BY gap DESC, observed_rate DESC, status) = 1
)
SELECT c.year, c.entity_id,
       CASE WHEN o.row_count IS NULL THEN 'added' WHEN n.row_count IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       coalesce(o.row_count, 0) AS old_rows, coalesce(n.row_count, 0) AS new_rows,
       o.observed_rate AS old_rate, n.observed_rate AS new_rate, o.gap AS old_gap, n.gap AS new_gap,
       o.status AS old_status, n.status AS new_status,
       concat(o.status, ' ', n.status) IN ('met below', 'below met') AS flipped
FROM changed c
LEFT JOIN best o
  ON NOT o.is_new AND o.year IS NOT DISTINCT FROM c.year AND o.entity_id IS NOT DISTINCT FROM c.entity_id
LEFT JOIN best n
  ON n.is_new AND n.year IS NOT DISTINCT FROM c.year AND n.entity_id IS NOT DISTINCT FROM c.entity_id

WITH nation AS (
    SELECT year, max(reference_rate) AS national_rate,
           max(list_extract([*COLUMNS('^target_')], year - 2023)) FILTER (year >= 2024)
               AS year_target
    FROM {{silver_national_target}}
    WHERE segment_code = 5 AND year IS NOT NULL
    GROUP BY year
)
SELECT n.year, national_rate, n.year_target,
       round_even((national_rate - n.year_target) * 100, 0) / 100 + 0 AS gap,
       count(*) FILTER (table_name = 'area_result') AS areas_compared,
       count(*) FILTER (table_name = 'area_result' AND status = 'met') AS areas_met,
       count(*) FILTER (table_name = 'entity_result') AS entities_compared,
       count(*) FILTER (table_name = 'entity_result' AND status = 'met') AS entities_met
FROM nation n
LEFT JOIN {{integrated_rows}} i ON i.year = n.year AND status IN ('met', 'below')
GROUP BY ALL

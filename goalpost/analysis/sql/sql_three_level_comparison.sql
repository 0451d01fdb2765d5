WITH by_area AS MATERIALIZED {{area_integrated}},
nation AS MATERIALIZED {{silver_national_target}},
beside AS (
    SELECT year, entity_id, area, observed_rate, gap,
           (SELECT max(a.observed_rate) FROM by_area a WHERE a.year = e.year AND a.area = e.area)
               AS area_rate,
           (SELECT max(a.gap) FROM by_area a WHERE a.year = e.year AND a.area = e.area) AS area_gap,
           (SELECT max(reference_rate) FROM nation n WHERE n.year = e.year AND segment_code = 5)
               AS national_rate
    FROM {{gold_target_vs_result}} e
    WHERE status IN ('met', 'below')
)
SELECT *, observed_rate > area_rate AS above_area, observed_rate > national_rate AS above_nation
FROM beside

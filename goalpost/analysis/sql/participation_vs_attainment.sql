SELECT year, coalesce(region, 'unknown') AS region,
       CASE WHEN participation >= 0 AND participation < 70 THEN 'under_70'
            WHEN participation >= 70 AND participation < 80 THEN '70_to_80'
            WHEN participation >= 80 AND participation < 90 THEN '80_to_90'
            WHEN participation >= 90 AND participation <= 100 THEN '90_to_100'
            ELSE 'unknown' END AS participation_class,
       count(*) AS row_count, avg(observed_rate) AS mean_rate,
       100 * avg((status = 'met')::INT) AS attainment_pct
FROM {{gold_target_vs_result}}
WHERE status IN ('met', 'below')
GROUP BY ALL

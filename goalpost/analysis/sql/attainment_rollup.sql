SELECT year, level,
       coalesce(CASE level WHEN 'nation' THEN 'all' WHEN 'region' THEN region ELSE area END,
                'unknown') AS territory,
       count(*) AS row_count,
       count(*) FILTER (status = 'no_target') AS no_target,
       count(*) FILTER (status = 'before_trajectory') AS before_trajectory,
       count(*) FILTER (status = 'year_target_missing') AS year_target_missing,
       count(*) FILTER (status = 'unclassified') AS unclassified,
       count(*) FILTER (band = 'far_above') AS far_above,
       count(*) FILTER (band = 'above') AS above,
       count(*) FILTER (band = 'slightly_below') AS slightly_below,
       count(*) FILTER (band = 'below') AS below,
       count(*) FILTER (band = 'far_below') AS far_below,
       100 * avg((status = 'met')::INT) FILTER (status IN ('met', 'below')) AS attainment_pct
FROM {{gold_target_vs_result}}, unnest(['nation', 'region', 'area']) AS levels(level)
GROUP BY ALL

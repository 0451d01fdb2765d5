SELECT entity_id, area, area_name, region,
       max(rate) FILTER (year = 2023) AS rate_2023,
       max(rate) FILTER (year = 2024) AS rate_2024,
       round((rate_2024 - rate_2023) * 100) / 100 + 0 AS rate_change,
       round((max(mean_score) FILTER (year = 2024) - max(mean_score) FILTER (year = 2023)) * 100)
           / 100 + 0 AS score_change,
       coalesce(['worsened', 'stable', 'improved'][2 + sign(rate_2024 - rate_2023)], 'incomplete')
           AS trend
FROM {{gold_entity_indicator}}
WHERE segment_code = 3
GROUP BY entity_id, area, area_name, region

SELECT year, entity_id, area, area_name, region, observed_rate, year_target, gap, status,
       has_target, target_2030,
       round((target_2030 - observed_rate) * 100) / 100 + 0 AS distance_to_2030,
       if(status IN ('met', 'below'),
          ['far_above', 'above', 'slightly_below', 'below', 'far_below']
              [1 + len(list_filter([10, 0, -10, -25], lambda edge: gap < edge))],
          'not_comparable') AS band,
       participation
FROM {{entity_integrated}}
LEFT JOIN {{areas}} ON area_code = entity_id[:2]

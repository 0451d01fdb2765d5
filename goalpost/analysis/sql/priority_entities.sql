SELECT year, area, row_number() OVER (PARTITION BY year, area ORDER BY gap, entity_id) AS priority,
       entity_id, observed_rate, year_target, gap, band
FROM {{yearly_verdicts}}
WHERE area IS NOT NULL AND gap < 0
QUALIFY priority <= 10

SELECT entity_id, year, rate,
       lag(year) OVER by_year AS previous_year,
       lag(rate) OVER by_year AS previous_rate,
       round((rate - previous_rate) * 100) / 100 + 0 AS rate_change,
       coalesce(['worsened', 'stable', 'improved'][2 + sign(rate - previous_rate)], 'incomplete')
           AS trend
FROM {{yearly_rates}}
WINDOW by_year AS (PARTITION BY entity_id ORDER BY year)

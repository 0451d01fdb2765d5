SELECT entity_id, count(*) AS years_used,
       regr_slope(rate, year) AS slope,
       regr_intercept(rate, year) + slope * max(year) AS latest_fit,
       least(greatest(regr_intercept(rate, year) + slope * 2030, 0), 100) AS projected_2030
FROM {{yearly_rates}}
WHERE year <= 2030
GROUP BY entity_id
HAVING count(*) >= 3

SELECT row_number() OVER (ORDER BY year, gap, entity_id, observed_rate, year_target, status)
           AS line_no,
       year, entity_id, observed_rate, year_target, gap, status
FROM {{entity_integrated}}

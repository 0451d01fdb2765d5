SELECT arrival_no, event_id, entity_id, year, segment_code, rate,
       lag(arrival_no) OVER series AS previous_arrival_no,
       lag(rate) OVER series AS previous_rate,
       rate - previous_rate AS jump
FROM {{updates}}
WHERE year IS NOT NULL AND segment_code IS NOT NULL
WINDOW series AS (PARTITION BY entity_id, year, segment_code ORDER BY arrival_no)
QUALIFY abs(jump) > 15

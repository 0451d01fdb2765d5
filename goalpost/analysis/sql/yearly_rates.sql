SELECT entity_id, year, area, max(rate) AS rate
FROM {{gold_entity_indicator}}
WHERE segment_code = 3 AND year IS NOT NULL AND entity_id IS NOT NULL AND rate BETWEEN 0 AND 100
GROUP BY entity_id, year, area

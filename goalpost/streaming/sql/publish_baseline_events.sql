-- Without the generated id and the time of publication.
SELECT 'nova_medicao' AS event_type, year, entity_id, segment_code, observed_rate AS rate,
       mean_score, 'baseline' AS origin
FROM {{silver_entity_result}}
WHERE year = 2024 AND segment_code = 3
  AND entity_id IS NOT NULL AND observed_rate IS NOT NULL AND mean_score IS NOT NULL

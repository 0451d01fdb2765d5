WITH latest AS MATERIALIZED {{latest_updates}}
SELECT year, entity_id, segment_code, rate, mean_score, 'stream' AS source, event_id, published_at
FROM latest
UNION ALL
SELECT year, entity_id, segment_code, max(observed_rate), max(mean_score), 'batch', NULL, NULL
FROM {{silver_entity_result}} ANTI JOIN latest USING (year, entity_id, segment_code)
WHERE year IS NOT NULL AND entity_id IS NOT NULL
GROUP BY year, entity_id, segment_code

WITH events AS MATERIALIZED {{stream_dedup_updates}}
SELECT r.event_id, r.entity_id, r.year, r.segment_code, r.rate AS revised_rate,
       m.event_id AS measurement_id, m.rate AS measured_rate, r.rate - m.rate AS correction,
       (epoch_us(r.published_at) - epoch_us(m.published_at)) // 1000000 AS delay_seconds
FROM events r
LEFT JOIN events m
  ON m.event_type = 'nova_medicao' AND m.published_at <= r.published_at
 AND m.entity_id = r.entity_id AND m.year = r.year AND m.segment_code = r.segment_code
WHERE r.event_type = 'revisao_resultado'
QUALIFY row_number() OVER (
    PARTITION BY r.event_id ORDER BY m.published_at DESC, m.arrival_no DESC) = 1

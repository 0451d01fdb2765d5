-- Every entity target row beside every result row of its year and entity.
SELECT t.year, t.entity_id, t.segment_code AS target_segment, r.segment_code AS result_segment,
       reference_rate, observed_rate, reference_rate - observed_rate AS difference
FROM {{silver_entity_target}} t
JOIN {{silver_entity_result}} r
  ON r.year IS NOT DISTINCT FROM t.year AND r.entity_id IS NOT DISTINCT FROM t.entity_id

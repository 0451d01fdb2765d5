-- Per entity and year, the compared row with the largest gap.
SELECT *
FROM {{gold_target_vs_result}}
WHERE status IN ('met', 'below') AND entity_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_id, year ORDER BY gap DESC, observed_rate DESC, year_target DESC) = 1

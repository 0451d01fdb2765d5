SELECT *
FROM {{updates}}
WHERE year IS NOT NULL AND segment_code IS NOT NULL AND published_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year, entity_id, segment_code ORDER BY published_at DESC, arrival_no DESC) = 1

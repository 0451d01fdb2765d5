WITH reports AS (
    SELECT *
    FROM {{stream_dedup_updates}}
    WHERE year IS NOT NULL AND segment_code IS NOT NULL AND published_at IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (
        PARTITION BY entity_id, year, segment_code, published_at)
), changes AS (
    SELECT *
    FROM reports
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (
        PARTITION BY entity_id, year, segment_code ORDER BY published_at)
)
SELECT entity_id, year, segment_code, row_number() OVER series AS version_no, event_id, rate,
       published_at AS valid_from, lead(published_at) OVER series AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW series AS (PARTITION BY entity_id, year, segment_code ORDER BY published_at)

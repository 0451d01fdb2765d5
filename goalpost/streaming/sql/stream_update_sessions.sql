WITH pauses AS (
    SELECT *, published_at - lag(published_at) OVER (PARTITION BY entity_id ORDER BY published_at)
                  AS pause
    FROM {{updates}}
    WHERE published_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY entity_id ORDER BY published_at) AS session_no
    FROM pauses
)
SELECT entity_id, min(published_at) AS session_start, max(published_at) AS session_end,
       count(*) AS updates, min(rate) AS min_rate, max(rate) AS max_rate
FROM numbered
GROUP BY entity_id, session_no

SELECT target_segment, result_segment, count(*) AS pairs,
       count(*) FILTER (abs(difference) <= 0.06) AS agreeing,
       agreeing / pairs AS agreement,
       row_number() OVER (PARTITION BY target_segment ORDER BY agreeing DESC, result_segment) = 1
           AS best_match
FROM {{rate_pairs}}
WHERE year IS NOT NULL AND entity_id IS NOT NULL AND difference IS NOT NULL
GROUP BY target_segment, result_segment

SELECT * EXCLUDE (result_segment)
FROM {{rate_pairs}}
WHERE result_segment = 3 AND abs(difference) > 0.06

SELECT year, entity_id,
       avg(observed_rate) FILTER (segment_code = -1) AS rate_unknown,
       avg(observed_rate) FILTER (segment_code = 0) AS rate_unidentified,
       avg(observed_rate) FILTER (segment_code = 2) AS rate_state,
       avg(observed_rate) FILTER (segment_code = 3) AS rate_municipal,
       avg(observed_rate) FILTER (segment_code = 5) AS rate_public,
       CASE WHEN rate_state + rate_municipal IS NOT NULL
            THEN rate_public BETWEEN least(rate_state, rate_municipal) - 0.01
                                 AND greatest(rate_state, rate_municipal) + 0.01 END AS coherent
FROM {{silver_entity_result}}
WHERE year IS NOT NULL AND entity_id IS NOT NULL AND observed_rate IS NOT NULL
GROUP BY year, entity_id

SELECT date_trunc('hour', appended_at) AS hour_start,
       count(*) AS lines_read,
       count(*) FILTER (outcome = 'blank') AS blank,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'invalid_json') AS invalid_json,
       count(*) FILTER (outcome LIKE 'missing%') AS missing_field,
       count(*) FILTER (outcome = 'bad_entity_id') AS bad_entity_id,
       count(*) FILTER (outcome = 'bad_rate') AS bad_rate,
       avg((outcome <> 'accepted')::INT) FILTER (outcome <> 'blank') AS reject_share,
       coalesce(reject_share > 0.25, false) AS alert
FROM {{judged_lines}}
GROUP BY hour_start

WITH so_far AS (
    SELECT entity_id, max(year) AS latest_year, arg_max(rate, year) AS latest_rate,
           (latest_rate - arg_min(rate, year)) / nullif(latest_year - min(year), 0) AS past_pace
    FROM {{yearly_rates}}
    WHERE year < 2030
    GROUP BY entity_id
), targets AS (
    SELECT entity_id, first(target_2030 ORDER BY year DESC, target_2030 DESC) AS target_2030
    FROM {{silver_entity_target}}
    WHERE segment_code = 3 AND year IS NOT NULL AND target_2030 IS NOT NULL
    GROUP BY entity_id
)
SELECT *,
       if(target_2030 <= latest_rate, 0, (target_2030 - latest_rate) / (2030 - latest_year))
           AS required_pace,
       CASE WHEN target_2030 IS NULL THEN 'no_target'
            WHEN required_pace = 0 THEN 'reached'
            WHEN past_pace IS NULL THEN 'unknown'
            WHEN past_pace >= required_pace THEN 'on_track'
            ELSE 'off_track' END AS outlook
FROM so_far LEFT JOIN targets USING (entity_id)

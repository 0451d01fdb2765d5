SELECT * EXCLUDE (arrived_at, area, region)
FROM {{updates}}
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY event_id)

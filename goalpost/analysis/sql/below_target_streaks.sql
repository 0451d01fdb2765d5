WITH verdicts AS MATERIALIZED {{yearly_verdicts}},
missed AS (
    SELECT entity_id, year, gap,
           year - 1 IS DISTINCT FROM lag(year) OVER (PARTITION BY entity_id ORDER BY year) AS opens
    FROM verdicts
    WHERE gap < 0
), streaks AS (
    SELECT *, max(year) FILTER (opens) OVER (PARTITION BY entity_id ORDER BY year) AS first_year
    FROM missed
)
SELECT entity_id, first_year, max(year) AS last_year, count(*) AS streak_years,
       min(gap) AS worst_gap,
       max(year) = (SELECT max(v.year) FROM verdicts v WHERE v.entity_id = s.entity_id) AS ongoing
FROM streaks s
GROUP BY entity_id, first_year
HAVING count(*) >= 2

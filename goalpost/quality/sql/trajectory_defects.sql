WITH trajectories AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, table_name, year, place, segment_code,
           [*COLUMNS('^target_')] AS targets
    FROM {{typed_rows}}
    WHERE table_name LIKE '%target'
), steps AS (
    SELECT *, targets[target_year - 2023] AS target,
           list_filter(targets[:target_year - 2024], lambda t: t IS NOT NULL)[-1] AS earlier
    FROM trajectories, range(2024, 2031) AS years(target_year)
), faults AS (
    SELECT row_id, table_name, year, place, segment_code,
           min(target_year) FILTER (list_count(targets) = 0) AS empty,
           min(target_year) FILTER (list_count(targets) > 0 AND targets[1] IS NULL) AS late_start,
           min(target_year) FILTER (target IS NULL AND earlier IS NOT NULL) AS hole,
           min(target_year) FILTER (target < earlier) AS falling,
           min(target_year) FILTER (target NOT BETWEEN 0 AND 100) AS out_of_range,
           min(target_year) FILTER (target_year = 2030 AND target <> 80) AS wrong_end
    FROM steps
    GROUP BY ALL
)
SELECT * EXCLUDE (row_id)
FROM (UNPIVOT faults ON empty, late_start, hole, falling, out_of_range, wrong_end
      INTO NAME defect VALUE target_year)

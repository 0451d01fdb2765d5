WITH counts AS MATERIALIZED (
    SELECT count(*) FILTER (status IN ('met', 'below')) AS compared,
           count(*) FILTER (status = 'met') AS met,
           count(*) FILTER (abs(observed_rate - year_target - gap) > 0.011) AS miscomputed,
           count(*) FILTER (coalesce(status, 'unclassified') = 'unclassified') AS unclassified
    FROM {{entity_integrated}}
)
SELECT 'comparable_exists' AS test, 'ERROR' AS severity, compared > 0 AS passed,
       compared::DOUBLE AS observed
FROM counts
UNION ALL
SELECT 'attainment_plausible', 'ERROR', met > 0 AND met < compared, 100 * met / compared
FROM counts WHERE compared > 0
UNION ALL SELECT 'gap_correct', 'ERROR', miscomputed = 0, miscomputed FROM counts
UNION ALL SELECT 'all_classified', 'ERROR', unclassified = 0, unclassified FROM counts

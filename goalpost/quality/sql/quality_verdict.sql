SELECT count(*) AS checks,
       count(*) FILTER (passed) AS passes,
       count(*) FILTER (NOT passed AND severity = 'WARN') AS failed_warnings,
       count(*) FILTER (NOT passed AND severity = 'ERROR') AS failed_errors,
       failed_errors = 0 AS approved
FROM {{quality_report}}

SELECT run_no, outcome, count(*) AS stored_rows,
       min(line_offset) AS first_offset, max(line_offset) AS last_offset
FROM {{judged_lines}}, range(1, 3) AS runs(run_no)
WHERE outcome <> 'blank'
GROUP BY ALL

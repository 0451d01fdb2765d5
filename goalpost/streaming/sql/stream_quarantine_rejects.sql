-- Without the time of receipt.
SELECT line_offset, outcome AS reason,
       regexp_replace(payload, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS content
FROM {{judged_lines}}
WHERE outcome NOT IN ('blank', 'accepted')

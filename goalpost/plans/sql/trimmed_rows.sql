-- The landed rows without Unicode white space around their cells.
SELECT regexp_replace(COLUMNS(*), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
FROM {{landed_rows}}

-- Each record of the re-delivered files with its cells and its file's column names.
WITH lines AS (
    SELECT file_name, delivered_at, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS no
    FROM (
        SELECT *, list_filter(regexp_extract_all(
                      ltrim(csv_text, chr(65279)) || chr(10),
                      '((?:"[^"]*"|[^\n])*?)\r?\n', 1), lambda line: line <> '') AS lines
        FROM result_files
    )
), split AS (
    SELECT *, list_transform(
                  regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                  lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM lines
)
SELECT r.file_name, r.no, r.delivered_at, h.cells AS names,
       len(r.cells) > len(h.cells) AS overlong,
       list_transform(r.cells, lambda cell: if(
           cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null',
                    'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
                    '-1.#QNAN'), NULL, cell)) AS cells
FROM split r
JOIN split h ON h.file_name = r.file_name AND h.no = 0
WHERE r.no > 0

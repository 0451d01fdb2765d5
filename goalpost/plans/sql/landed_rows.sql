-- The sources with their missing markers as nulls.
SELECT CASE WHEN NOT list_contains(
           ['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'],
           COLUMNS(*))
       THEN COLUMNS(*) END
FROM {{source_rows}}

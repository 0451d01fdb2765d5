SELECT year, area, segment_code, level_no, count(*) AS row_count,
       avg(shares[level_no + 1]) AS mean_share,
       avg(list_sum(shares[:level_no + 1])) AS cumulative_share
FROM (SELECT *, [*COLUMNS('^level_')] AS shares FROM {{gold_entity_indicator}}),
     range(9) AS levels(level_no)
WHERE year IS NOT NULL AND area IS NOT NULL AND list_count(shares) = 9
GROUP BY ALL

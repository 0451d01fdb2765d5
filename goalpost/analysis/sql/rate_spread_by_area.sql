WITH rates AS MATERIALIZED (
    SELECT year, unnest([coalesce(area, 'unknown'), 'all']) AS area, rate FROM {{yearly_rates}}
), differences AS (
    SELECT year, area, sum(abs(a.rate - b.rate)) AS total
    FROM rates a JOIN rates b USING (year, area)
    GROUP BY year, area
)
SELECT year, area, count(*) AS entities,
       quantile_cont(rate, 0.1) AS p10, quantile_cont(rate, 0.5) AS p50,
       quantile_cont(rate, 0.9) AS p90,
       if(total = 0, 0, total / (2 * count(*) * sum(rate))) AS gini
FROM rates JOIN differences USING (year, area)
GROUP BY year, area, total

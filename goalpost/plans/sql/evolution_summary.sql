WITH evolution AS MATERIALIZED {{gold_period_evolution}}
SELECT trend, count(*) AS entities,
       row_number() OVER (ORDER BY count(*) DESC, trend) AS size_rank,
       (SELECT round(sum((rate_change * 100)::BIGINT) / count(rate_change)) / 100 + 0
        FROM evolution)
           AS overall_mean_change
FROM evolution
GROUP BY trend

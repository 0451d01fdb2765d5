-- Means are rounded in whole billionths, so that no double decides a half cent.
WITH sums AS (
    SELECT area, area_name, region, year, count(*) AS entity_count,
           sum((rate * 1e9)::HUGEINT) AS rate_sum, nullif(count(rate), 0) AS rates,
           sum((mean_score * 1e9)::HUGEINT) AS score_sum, nullif(count(mean_score), 0) AS scores
    FROM {{gold_entity_indicator}}
    WHERE segment_code = 3 AND area IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT *,
           sign(rate_sum) * ((abs(rate_sum) // rates + 5000000) // 10000000) / 100 AS avg_rate,
           sign(score_sum) * ((abs(score_sum) // scores + 5000000) // 10000000) / 100 AS avg_score
    FROM sums
)
SELECT m.area, area_name, region, m.year,
       p.observed_rate AS published_rate, p.mean_score AS published_score,
       entity_count, avg_rate, avg_score,
       rank() OVER (PARTITION BY m.year ORDER BY avg_rate DESC NULLS LAST) AS national_rank
FROM means m
LEFT JOIN {{silver_area_result}} p ON p.segment_code = 5 AND p.area = m.area AND p.year = m.year

SELECT year, count(*) AS pairs, count(*) - count(distance) AS null_pairs,
       count(*) FILTER (distance > 0.01) AS over_0_01,
       count(*) FILTER (distance > 0.06) AS over_0_06,
       count(*) FILTER (distance > 1) AS over_1,
       count(*) FILTER (distance > 10) AS over_10,
       max(distance) AS max_distance,
       max(distance) FILTER (distance <= 0.06) AS max_tolerated
FROM (SELECT year, abs(difference) AS distance FROM {{rate_pairs}} WHERE result_segment = 3)
GROUP BY year

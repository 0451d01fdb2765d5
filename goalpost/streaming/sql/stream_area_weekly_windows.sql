SELECT date_trunc('day', published_at) - to_days(back::INT) AS window_start,
       coalesce(area, 'unknown') AS area,
       count(*) AS updates,
       count(*) FILTER (event_type = 'revisao_resultado') AS revisions,
       avg(rate) AS mean_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM {{updates}}, range(7) AS days(back)
WHERE published_at IS NOT NULL
GROUP BY ALL

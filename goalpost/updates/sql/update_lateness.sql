WITH timed AS (
    SELECT *,
           epoch_us(arrived_at) - epoch_us(published_at) AS delay,
           min(arrival_no) OVER (PARTITION BY event_id) AS first_arrival,
           max(published_at) OVER (PARTITION BY entity_id ORDER BY arrival_no) AS newest
    FROM {{updates}}
)
SELECT arrived_at::DATE AS arrival_day,
       count(*) AS updates,
       count(*) FILTER (arrival_no > first_arrival) AS resent,
       count(*) - count(published_at) AS undated,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600e6) AS over_hour,
       count(*) FILTER (delay > 86400e6) AS over_day,
       count(*) FILTER (published_at < newest) AS out_of_order,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM timed
GROUP BY arrival_day

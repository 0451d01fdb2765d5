WITH verdicts AS MATERIALIZED {{yearly_verdicts}}
SELECT a.year AS from_year, a.band AS from_band, b.band AS to_band, count(*) AS entities,
       count(*) / sum(count(*)) OVER (PARTITION BY a.year, a.band) AS share
FROM verdicts a
JOIN verdicts b ON b.entity_id = a.entity_id AND b.year = a.year + 1
GROUP BY a.year, a.band, b.band

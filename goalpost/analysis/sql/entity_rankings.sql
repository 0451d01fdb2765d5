WITH ranked AS MATERIALIZED (
    SELECT *,
           rank() OVER (PARTITION BY year ORDER BY rate DESC) AS national_rank,
           if(area IS NULL, NULL, rank() OVER (PARTITION BY year, area ORDER BY rate DESC))
               AS area_rank,
           100 * cume_dist() OVER (PARTITION BY year ORDER BY rate) AS percentile
    FROM {{yearly_rates}}
)
SELECT this.*, earlier.national_rank - this.national_rank AS places_gained
FROM ranked this
LEFT JOIN ranked earlier ON earlier.entity_id = this.entity_id AND earlier.year = this.year - 1

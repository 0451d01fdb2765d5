-- A full rebuild of the mart, with the merged results in place of the delivered ones.
WITH merged AS MATERIALIZED {{redelivery_upsert}}
FROM (
    WITH raw_entity_result AS (
        SELECT year::VARCHAR AS ano, entity_id AS id_municipio, segment_code::VARCHAR AS rede,
               observed_rate::VARCHAR AS taxa_alfabetizacao
        FROM merged
    )
    FROM {{gold_target_vs_result}}
)

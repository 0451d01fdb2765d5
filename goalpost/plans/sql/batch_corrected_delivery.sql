-- Typing is idempotent, so the corrected delivery can be rendered from the typed rows.
WITH kept AS MATERIALIZED (
    SELECT r.table_name, r.year::VARCHAR AS ano, entity_id AS id_municipio, area AS sigla_uf,
           grade::VARCHAR AS serie, segment_code::VARCHAR AS rede,
           rate::VARCHAR AS taxa_alfabetizacao, mean_score::VARCHAR AS media_portugues,
           COLUMNS('^level_(\d)')::VARCHAR AS 'proporcao_aluno_nivel_\1',
           COLUMNS('^target_(\d+)')::VARCHAR AS 'meta_alfabetizacao_\1',
           attainment_level::VARCHAR AS nivel_alfabetizacao,
           participation::VARCHAR AS percentual_participacao
    FROM {{typed_rows}} r
    ANTI JOIN {{quality_offenders}} o
      ON o.table_name = r.table_name
     AND o.year IS NOT DISTINCT FROM r.year AND o.place IS NOT DISTINCT FROM r.place
), settings AS (SELECT 2700000 AS entity_ceiling)
FROM (
    WITH raw_entity_result AS (
        SELECT * EXCLUDE (table_name) FROM kept WHERE table_name = 'entity_result'
    ), raw_area_result AS (
        SELECT * EXCLUDE (table_name) FROM kept WHERE table_name = 'area_result'
    ), raw_entity_target AS (
        SELECT * EXCLUDE (table_name) FROM kept WHERE table_name = 'entity_target'
    ), raw_area_target AS (
        SELECT * EXCLUDE (table_name) FROM kept WHERE table_name = 'area_target'
    ), raw_national_target AS (
        SELECT * EXCLUDE (table_name) FROM kept WHERE table_name = 'national_target'
    )
    FROM {{batch_outcome}}
)

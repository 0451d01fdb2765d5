-- All five standardised tables as one; the rate is not yet named after the table's role.
WITH numbers AS (
    SELECT table_name, id_municipio AS id, sigla_uf, rede,
           TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (table_name, id_municipio, sigla_uf, rede)),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM {{trimmed_rows}}
), finite AS (
    SELECT table_name, id, sigla_uf, rede,
           list_filter([COLUMNS(* EXCLUDE (table_name, id, sigla_uf, rede))],
                       lambda value: isfinite(value))[1]
    FROM numbers
)
SELECT table_name, delivery_no,
       CASE WHEN ano = floor(ano) THEN TRY_CAST(ano AS BIGINT) END AS year,
       CASE WHEN length(id) >= 7 THEN id
            WHEN id[1] IN ('+', '-') THEN id[1] || lpad(id[2:], 6, '0')
            ELSE lpad(id, 7, '0') END AS entity_id,
       upper(sigla_uf) AS area,
       CASE WHEN table_name = 'national_target' THEN 'nation'
            ELSE coalesce(entity_id, area) END AS place,
       CASE WHEN serie = floor(serie) THEN TRY_CAST(serie AS BIGINT) END AS grade,
       CASE WHEN rede = '0' THEN 0
            WHEN rede IN ('2', 'Estadual') THEN 2
            WHEN rede IN ('3', 'Municipal') THEN 3
            WHEN rede IN ('5', 'Pública', 'Publica') THEN 5
            ELSE -1 END::BIGINT AS segment_code,
       CASE segment_code WHEN 0 THEN 'unidentified' WHEN 2 THEN 'state' WHEN 3 THEN 'municipal'
                         WHEN 5 THEN 'public' ELSE 'unknown' END AS segment_name,
       taxa_alfabetizacao AS rate,
       media_portugues AS mean_score,
       COLUMNS('proporcao_aluno_nivel_(\d)') AS 'level_\1',
       COLUMNS('meta_alfabetizacao_(\d+)') AS 'target_\1',
       nivel_alfabetizacao AS attainment_level,
       percentual_participacao AS participation
FROM finite

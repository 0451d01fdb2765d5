-- Without the batch number and the time of ingestion.
SELECT line_offset,
       event ->> 'evento_id' AS event_id,
       event ->> 'publicado_em' AS published_at,
       event ->> 'tipo' AS event_type,
       if(json_type(event, 'ano') LIKE '%BIGINT',
          TRY_CAST(event ->> 'ano' AS BIGINT), NULL) AS year,
       event ->> 'id_municipio' AS entity_id,
       if(json_type(event, 'rede_codigo') LIKE '%BIGINT',
          TRY_CAST(event ->> 'rede_codigo' AS BIGINT), NULL) AS segment_code,
       TRY_CAST(event ->> 'taxa_alfabetizacao' AS DOUBLE) AS rate,
       if(json_type(event, 'media_portugues') IN ('UBIGINT', 'BIGINT', 'DOUBLE'),
          TRY_CAST(event ->> 'media_portugues' AS DOUBLE), NULL) AS mean_score,
       event ->> 'origem' AS origin,
       payload,
       'streaming' AS _origin
FROM {{judged_lines}}
WHERE outcome = 'accepted'

SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS line_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       field_name IN ('evento_id', 'publicado_em', 'tipo', 'ano', 'id_municipio', 'rede_codigo',
                      'taxa_alfabetizacao', 'media_portugues', 'origem') AS declared
FROM {{judged_lines}}, json_each(event) AS member
GROUP BY 1, 2

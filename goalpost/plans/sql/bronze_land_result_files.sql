SELECT file_name AS _source_file, no AS record_no, timezone('UTC', delivered_at) AS delivered_at,
       cells[list_position(names, 'ano')] AS ano,
       cells[list_position(names, 'id_municipio')] AS id_municipio,
       cells[list_position(names, 'serie')] AS serie,
       cells[list_position(names, 'rede')] AS rede,
       cells[list_position(names, 'taxa_alfabetizacao')] AS taxa_alfabetizacao,
       cells[list_position(names, 'media_portugues')] AS media_portugues,
       cells[list_position(names, 'proporcao_aluno_nivel_0')] AS proporcao_aluno_nivel_0,
       cells[list_position(names, 'proporcao_aluno_nivel_1')] AS proporcao_aluno_nivel_1,
       cells[list_position(names, 'proporcao_aluno_nivel_2')] AS proporcao_aluno_nivel_2,
       cells[list_position(names, 'proporcao_aluno_nivel_3')] AS proporcao_aluno_nivel_3,
       cells[list_position(names, 'proporcao_aluno_nivel_4')] AS proporcao_aluno_nivel_4,
       cells[list_position(names, 'proporcao_aluno_nivel_5')] AS proporcao_aluno_nivel_5,
       cells[list_position(names, 'proporcao_aluno_nivel_6')] AS proporcao_aluno_nivel_6,
       cells[list_position(names, 'proporcao_aluno_nivel_7')] AS proporcao_aluno_nivel_7,
       cells[list_position(names, 'proporcao_aluno_nivel_8')] AS proporcao_aluno_nivel_8,
       cells[list_position(names, 'observacao')] AS observacao
FROM {{file_records}}
WHERE NOT overlong

SELECT codigo_uf AS area_code, sigla_uf AS area, nome_uf AS area_name, regiao AS region
FROM area_dim

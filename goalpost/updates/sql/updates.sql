-- The landed updates under their English names, with their territory and times in UTC.
SELECT evento_id AS event_id, arrival_no, timezone('UTC', publicado_em) AS published_at,
       tipo AS event_type, ano AS year, id_municipio AS entity_id, rede_codigo AS segment_code,
       taxa_alfabetizacao AS rate, media_portugues AS mean_score, origem AS origin,
       timezone('UTC', ingerido_em) AS arrived_at, area, region
FROM landed_updates LEFT JOIN {{areas}} ON area_code = id_municipio[:2]

SELECT table_name, rede AS raw_value, count(*) AS row_count
FROM {{trimmed_rows}}
WHERE coalesce(rede, '') NOT IN ('0', '2', '3', '5', 'Estadual', 'Municipal', 'Pública', 'Publica')
GROUP BY ALL

-- Each topic line with its parsed event and outcome. DuckDB's parser also takes NaN, Infinity,
-- trailing commas and repeated keys, so those are ruled out separately.
WITH objects AS MATERIALIZED (
    SELECT line_offset, timezone('UTC', appended_at) AS appended_at, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                     AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                            '(?i)nan|inf|,\s*[\]}]')
                THEN payload END AS object
    FROM topic_lines
), repeating AS (
    SELECT line_offset FROM objects, json_tree(object) AS node
    GROUP BY line_offset, node.parent, node.key
    HAVING count(*) > 1
), events AS (
    SELECT * EXCLUDE (object), if(line_offset IN (FROM repeating), NULL, object::JSON) AS event
    FROM objects
)
SELECT *,
       list_filter(['evento_id', 'publicado_em', 'tipo', 'ano', 'id_municipio',
                    'taxa_alfabetizacao'],
                   lambda field: json_extract_string(event, field) IS NULL)[1] AS first_missing,
       CASE WHEN regexp_full_match(payload, '[\t-\r\x85\pZ]*') THEN 'blank'
            WHEN event IS NULL THEN 'invalid_json'
            WHEN first_missing IS NOT NULL THEN 'missing_' || first_missing
            WHEN NOT regexp_full_match(event ->> 'id_municipio', '\d{7}') THEN 'bad_entity_id'
            WHEN json_type(event, 'taxa_alfabetizacao') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 OR TRY_CAST(event ->> 'taxa_alfabetizacao' AS DOUBLE) NOT BETWEEN 0 AND 100
                THEN 'bad_rate'
            ELSE 'accepted' END AS outcome
FROM events

-- The landed re-deliveries, typed like entity results and numbered in order of precedence.
WITH records AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY delivered_at, _source_file, record_no) AS no, *
    FROM {{bronze_land_result_files}}
), typed AS (
    WITH raw_entity_result AS (
        SELECT no::VARCHAR AS delivery_no,
               * EXCLUDE (no, _source_file, record_no, delivered_at, observacao)
        FROM records
    )
    FROM {{typed_rows}}
)
SELECT typed.*, _source_file AS delivery_file, record_no
FROM typed JOIN records ON no = delivery_no

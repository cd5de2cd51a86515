WITH cells AS (
    SELECT 'atracacao' AS table_name, column_name, value
    FROM atracacao UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (id_atracacao, ano_pasta, recebido_em)))
    )
    UNION ALL
    SELECT 'tempos_atracacao' AS table_name, column_name, value
    FROM tempos_atracacao UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (id_atracacao, ano_pasta, recebido_em)))
    )
    UNION ALL
    SELECT 'carga' AS table_name, column_name, value
    FROM carga UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (id_carga, id_atracacao, ano_pasta, recebido_em)))
    )
    UNION ALL
    SELECT 'carga_conteinerizada' AS table_name, column_name, value
    FROM carga_conteinerizada UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (id_carga, ano_pasta, recebido_em)))
    )
)
SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = 'Valor Discrepante') AS marker_count,
    count(*) FILTER (value IN (SELECT token FROM missing_tokens)) AS token_count,
    count(DISTINCT value) FILTER (NOT list_contains(placeholders, value)) AS distinct_values,
    (max(length(value)) FILTER (NOT list_contains(placeholders, value)))::INTEGER AS max_length
FROM cells, placeholders
GROUP BY table_name, column_name

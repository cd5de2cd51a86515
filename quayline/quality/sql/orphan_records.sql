SELECT child_table, missing_id, count(*) AS orphan_rows, min(recebido_em) AS first_received
FROM (
    SELECT 'tempos_atracacao' AS child_table, id_atracacao AS missing_id, recebido_em
    FROM tempos_atracacao ANTI JOIN atracacao USING (id_atracacao)
    UNION ALL
    SELECT 'paralisacao', id_atracacao, recebido_em
    FROM paralisacao ANTI JOIN atracacao USING (id_atracacao)
    UNION ALL
    SELECT 'carga', id_atracacao, recebido_em
    FROM carga ANTI JOIN atracacao USING (id_atracacao)
    UNION ALL
    SELECT 'carga_conteinerizada', id_carga, recebido_em
    FROM carga_conteinerizada ANTI JOIN carga USING (id_carga)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL

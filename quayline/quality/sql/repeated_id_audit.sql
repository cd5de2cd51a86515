WITH reports AS (
    SELECT 'atracacao' AS table_name, id_atracacao AS record_id, ano_pasta, recebido_em,
        hash(*COLUMNS(* EXCLUDE (ano_pasta, recebido_em))) AS version
    FROM atracacao
    UNION ALL
    SELECT 'tempos_atracacao' AS table_name, id_atracacao AS record_id, ano_pasta, recebido_em,
        hash(*COLUMNS(* EXCLUDE (ano_pasta, recebido_em))) AS version
    FROM tempos_atracacao
    UNION ALL
    SELECT 'carga' AS table_name, id_carga AS record_id, ano_pasta, recebido_em,
        hash(*COLUMNS(* EXCLUDE (ano_pasta, recebido_em))) AS version
    FROM carga
)
SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT version) AS versions,
    count(DISTINCT ano_pasta) AS year_folders, min(recebido_em) AS first_received,
    max(recebido_em) AS last_received
FROM reports WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1

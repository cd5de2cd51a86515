-- Common table expressions for the statements in the sql folders. They are written for DuckDB, in
-- the plainest way rather than the fastest, so that tests can hold the Spark jobs against them.
WITH missing_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
placeholders AS (
    SELECT list(token) || ['Valor Discrepante'] AS placeholders FROM missing_tokens
),
calls AS (
    SELECT *,
        CASE WHEN regexp_full_match(data_chegada, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(data_chegada, '%d/%m/%Y %H:%M:%S') END AS arrived,
        CASE WHEN regexp_full_match(data_atracacao, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(data_atracacao, '%d/%m/%Y %H:%M:%S') END AS berthed,
        CASE WHEN regexp_full_match(data_inicio_operacao, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(data_inicio_operacao, '%d/%m/%Y %H:%M:%S') END AS work_start,
        CASE WHEN regexp_full_match(data_termino_operacao, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(data_termino_operacao, '%d/%m/%Y %H:%M:%S') END AS work_end,
        CASE WHEN regexp_full_match(data_desatracacao, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(data_desatracacao, '%d/%m/%Y %H:%M:%S') END AS unberthed
    FROM atracacao
),
durations AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_espera_atracacao, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(t_espera_atracacao, ',', '.')::DECIMAL(28, 6) END AS wait_hours,
        CASE WHEN regexp_full_match(t_espera_inicio_op, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(t_espera_inicio_op, ',', '.')::DECIMAL(28, 6) END AS setup_hours,
        CASE WHEN regexp_full_match(t_operacao, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(t_operacao, ',', '.')::DECIMAL(28, 6) END AS work_hours,
        CASE WHEN regexp_full_match(t_espera_desatracacao, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(t_espera_desatracacao, ',', '.')::DECIMAL(28, 6) END AS leaving_hours,
        CASE WHEN regexp_full_match(t_atracado, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(t_atracado, ',', '.')::DECIMAL(28, 6) END AS berthed_hours,
        CASE WHEN regexp_full_match(t_estadia, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(t_estadia, ',', '.')::DECIMAL(28, 6) END AS stay_hours
    FROM tempos_atracacao
),
stoppages AS (
    SELECT *,
        CASE WHEN regexp_full_match(data_inicio, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(data_inicio, '%d/%m/%Y %H:%M:%S') END AS stopped,
        CASE WHEN regexp_full_match(data_fim, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(data_fim, '%d/%m/%Y %H:%M:%S') END AS resumed
    FROM paralisacao
),
cargo AS (
    SELECT *,
        coalesce(acondicionamento = 'Conteinerizada', false) AS boxed,
        CASE WHEN regexp_full_match(peso_bruto, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(peso_bruto, ',', '.')::DECIMAL(28, 6) END AS gross,
        CASE WHEN regexp_full_match(teu, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(teu, ',', '.')::DECIMAL(28, 6) END AS units
    FROM carga
),
contents AS (
    SELECT *,
        CASE WHEN regexp_full_match(peso_conteinerizado, '-?\d{1,12}(,\d{1,6})?')
            THEN replace(peso_conteinerizado, ',', '.')::DECIMAL(28, 6) END AS content_weight
    FROM carga_conteinerizada
),
expanded_cargo AS (
    SELECT c.*, k.peso_conteinerizado,
        CASE WHEN boxed THEN k.cd_mercadoria_conteinerizada ELSE c.cd_mercadoria END AS commodity,
        CASE WHEN boxed THEN k.peso_conteinerizado ELSE c.peso_bruto END AS peso_liquido,
        CASE WHEN boxed THEN k.content_weight ELSE c.gross END AS net
    FROM cargo c LEFT JOIN contents k ON c.id_carga = k.id_carga
),
call_periods AS (
    SELECT id_atracacao, min(cdtup) AS cdtup,
        date_trunc('month', min(work_start))::DATE AS month_start
    FROM calls GROUP BY id_atracacao
),
call_ports AS (
    SELECT id_atracacao, cdtup FROM call_periods WHERE cdtup IS NOT NULL
),
waits AS (
    SELECT cdtup, id_atracacao, min(arrived) AS arrived, min(berthed) AS berthed
    FROM calls
    WHERE cdtup IS NOT NULL AND id_atracacao IS NOT NULL AND berthed >= arrived
    GROUP BY cdtup, id_atracacao
),
stays AS (
    SELECT id_berco, id_atracacao, berthed, unberthed
    FROM calls WHERE id_berco IS NOT NULL AND unberthed > berthed
),
legs AS (
    SELECT origem, destino, count(*) AS movements FROM carga WHERE origem <> destino GROUP BY ALL
),
places AS (
    SELECT origem AS place_code FROM legs UNION SELECT destino FROM legs
)

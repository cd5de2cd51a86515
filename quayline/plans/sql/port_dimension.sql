WITH winners AS (
    SELECT cdtup, attribute, value
    FROM atracacao UNPIVOT (value FOR attribute IN (
        porto_atracacao, complexo_portuario, tipo_autoridade, municipio, sguf, regiao_geografica
    )), placeholders
    WHERE NOT list_contains(placeholders, value)
    GROUP BY cdtup, attribute, value
    QUALIFY row_number() OVER (PARTITION BY cdtup, attribute ORDER BY count(*) DESC, value) = 1
),
sizes AS (
    SELECT cdtup, count(*) AS call_rows, count(DISTINCT id_berco) AS berths
    FROM atracacao WHERE cdtup IS NOT NULL GROUP BY cdtup
)
SELECT cdtup,
    any_value(value) FILTER (attribute = 'porto_atracacao') AS porto_atracacao,
    any_value(value) FILTER (attribute = 'complexo_portuario') AS complexo_portuario,
    any_value(value) FILTER (attribute = 'tipo_autoridade') AS tipo_autoridade,
    any_value(value) FILTER (attribute = 'municipio') AS municipio,
    any_value(value) FILTER (attribute = 'sguf') AS sguf,
    any_value(value) FILTER (attribute = 'regiao_geografica') AS regiao_geografica,
    call_rows, berths
FROM sizes LEFT JOIN winners USING (cdtup)
GROUP BY cdtup, call_rows, berths

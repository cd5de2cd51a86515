WITH lags AS (
    SELECT cdtup, year(max(unberthed))::INTEGER AS ano,
        (min(recebido_em)::DATE - max(unberthed)::DATE)::INTEGER AS lag_days
    FROM calls WHERE cdtup IS NOT NULL AND id_atracacao IS NOT NULL GROUP BY cdtup, id_atracacao
)
SELECT cdtup, ano, count(*) AS calls,
    list_sort(list(lag_days))[(count(*) * 50 + 99) // 100] AS p50_days,
    list_sort(list(lag_days))[(count(*) * 95 + 99) // 100] AS p95_days,
    max(lag_days) AS max_days
FROM lags WHERE lag_days IS NOT NULL GROUP BY cdtup, ano

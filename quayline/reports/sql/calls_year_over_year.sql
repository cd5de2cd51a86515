WITH monthly AS (
    SELECT cdtup, year(work_start)::INTEGER AS ano, month(work_start)::INTEGER AS mes,
        count(DISTINCT id_atracacao) AS calls
    FROM calls WHERE cdtup IS NOT NULL AND id_atracacao IS NOT NULL AND work_start IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, coalesce(p.calls, 0) AS previous_calls, m.calls / p.calls AS growth_ratio
FROM monthly m LEFT JOIN monthly p ON p.cdtup = m.cdtup AND p.mes = m.mes AND p.ano = m.ano - 1

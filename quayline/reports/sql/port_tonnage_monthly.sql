WITH weighed AS (
    SELECT id_atracacao, gross,
        if(boxed, (SELECT sum(content_weight) FROM contents k WHERE k.id_carga = c.id_carga), gross)
            AS net
    FROM cargo c
)
SELECT cdtup, month_start, count(*) AS cargo_rows, sum(gross)::DECIMAL(28, 6) AS gross_tonnes,
    sum(net)::DECIMAL(28, 6) AS net_tonnes
FROM weighed LEFT JOIN call_periods USING (id_atracacao) GROUP BY ALL

WITH per_call AS (
    SELECT id_atracacao, min(id_berco) AS id_berco,
        (SELECT max(work_hours) FROM durations d
            WHERE d.id_atracacao = a.id_atracacao AND work_hours > 0) AS call_hours,
        (SELECT sum(gross) FROM cargo c
            WHERE c.id_atracacao = a.id_atracacao AND gross > 0) AS call_tonnes
    FROM atracacao a GROUP BY id_atracacao
)
SELECT id_berco, count(*) AS calls, sum(call_tonnes)::DECIMAL(28, 6) AS tonnes,
    sum(call_hours)::DECIMAL(28, 6) AS work_hours,
    tonnes::DOUBLE / work_hours::DOUBLE AS tonnes_per_hour
FROM per_call WHERE id_berco IS NOT NULL AND call_hours IS NOT NULL AND call_tonnes IS NOT NULL
GROUP BY id_berco

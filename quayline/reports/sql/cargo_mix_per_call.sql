SELECT id_atracacao, count(c.id_atracacao) AS cargo_rows, count(DISTINCT destino) AS destinations,
    sum(if(kind = 1, weight, 0))::DECIMAL(28, 6) AS container_tonnes,
    sum(if(kind = 2, weight, 0))::DECIMAL(28, 6) AS dry_tonnes,
    sum(if(kind = 3, weight, 0))::DECIMAL(28, 6) AS liquid_tonnes,
    sum(if(kind = 0, weight, 0))::DECIMAL(28, 6) AS other_tonnes
FROM (SELECT DISTINCT id_atracacao FROM atracacao WHERE id_atracacao IS NOT NULL) a
LEFT JOIN (
    SELECT *, coalesce(gross, 0) AS weight,
        coalesce(list_position(['Contêiner', 'Granel Seco', 'Granel Líquido'], natureza_carga), 0)
            AS kind
    FROM cargo
) c USING (id_atracacao)
GROUP BY id_atracacao

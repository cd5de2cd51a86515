WITH shares AS (
    SELECT commodity, cdtup, sum(net) AS weight,
        sum(net)::DOUBLE / (sum(sum(net)) OVER (PARTITION BY commodity))::DOUBLE AS part
    FROM expanded_cargo JOIN call_ports USING (id_atracacao)
    WHERE commodity IS NOT NULL AND net > 0 GROUP BY commodity, cdtup
)
SELECT commodity AS cd_mercadoria, count(*) AS ports, sum(weight)::DECIMAL(28, 6) AS net_tonnes,
    first(cdtup ORDER BY weight DESC, cdtup) AS top_port, max(part) AS top_share,
    sum(part * part) AS concentration
FROM shares GROUP BY commodity

SELECT cdtup, ano_pasta,
    (row_number() OVER (PARTITION BY cdtup, ano_pasta ORDER BY sum(net) DESC, commodity))::INTEGER
        AS commodity_rank,
    commodity AS cd_mercadoria, sum(net)::DECIMAL(28, 6) AS net_tonnes
FROM expanded_cargo JOIN call_ports USING (id_atracacao)
WHERE commodity IS NOT NULL AND net > 0
GROUP BY cdtup, ano_pasta, commodity
QUALIFY commodity_rank <= 5

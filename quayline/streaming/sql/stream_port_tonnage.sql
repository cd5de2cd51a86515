SELECT cdtup, date_trunc('week', recebido_em)::DATE - days_back AS window_start,
    count(*) AS cargo_rows, sum(gross)::DECIMAL(28, 6) AS gross_tonnes
FROM cargo JOIN call_ports USING (id_atracacao), unnest([0, 7, 14, 21]) AS windows(days_back)
GROUP BY ALL

SELECT cdtup, ano_pasta, count(*) AS value_count,
    quantile_cont(wait_hours::DOUBLE, 0.5) AS p50_hours,
    quantile_cont(wait_hours::DOUBLE, 0.9) AS p90_hours,
    quantile_cont(wait_hours::DOUBLE, 0.99) AS p99_hours
FROM durations JOIN call_ports USING (id_atracacao)
WHERE wait_hours >= 0 GROUP BY ALL

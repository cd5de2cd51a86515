SELECT grouping(ano_pasta, tipo_navegacao, natureza_carga, sentido)::INTEGER AS rolled_up,
    ano_pasta, tipo_navegacao, natureza_carga, sentido, count(*) AS cargo_rows,
    count(DISTINCT id_atracacao) AS calls, sum(gross)::DECIMAL(28, 6) AS gross_tonnes,
    sum(units)::DECIMAL(28, 6) AS total_teu
FROM cargo GROUP BY CUBE (ano_pasta, tipo_navegacao, natureza_carga, sentido)

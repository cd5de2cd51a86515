SELECT year(berthed)::INTEGER AS ano_atracacao, strftime(berthed, '%m') AS mes_atracacao,
    year(work_start)::INTEGER AS ano_inicio_operacao,
    strftime(work_start, '%m') AS mes_inicio_operacao, count(*) AS call_rows,
    date_diff('month', berthed, work_start)::INTEGER AS months_apart
FROM calls GROUP BY ALL

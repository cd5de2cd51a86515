SELECT * EXCLUDE (ano_pasta, recebido_em), min(recebido_em) AS first_received
FROM carga GROUP BY ALL

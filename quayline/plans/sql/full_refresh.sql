SELECT * EXCLUDE (recebido_em) FROM carga_conteinerizada
QUALIFY dense_rank() OVER (ORDER BY ano_pasta DESC) <= 2

SELECT id_atracacao, nullif(COLUMNS(* EXCLUDE (id_atracacao, ano_pasta, recebido_em)), '')
FROM atracacao

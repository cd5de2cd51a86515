SELECT c.id_atracacao, cdtup, id_berco, berco, porto_atracacao, apelido_instalacao,
    complexo_portuario, tipo_autoridade, berthed AS data_atracacao, arrived AS data_chegada,
    unberthed AS data_desatracacao, work_start AS data_inicio_operacao,
    work_end AS data_termino_operacao, year(work_start)::INTEGER AS ano_inicio_operacao,
    strftime(work_start, '%m') AS mes_inicio_operacao, tipo_operacao, nacionalidade_armador,
    flag_mc_operacao, terminal, municipio, uf, sguf, regiao_geografica, t_espera_atracacao,
    t_espera_inicio_op, t_operacao, t_espera_desatracacao, t_atracado, t_estadia
FROM calls c LEFT JOIN durations d ON c.id_atracacao = d.id_atracacao

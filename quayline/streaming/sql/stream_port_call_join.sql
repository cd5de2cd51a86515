SELECT c.id_atracacao, cdtup, work_start AS data_inicio_operacao, c.recebido_em AS call_received,
    d.recebido_em AS durations_received, t_espera_atracacao, t_espera_inicio_op, t_operacao,
    t_espera_desatracacao, t_atracado, t_estadia
FROM calls c LEFT JOIN durations d ON c.id_atracacao = d.id_atracacao
    AND d.recebido_em BETWEEN c.recebido_em - INTERVAL 30 DAYS AND c.recebido_em + INTERVAL 30 DAYS

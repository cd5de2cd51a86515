SELECT * EXCLUDE (ano_pasta) FROM atracacao WHERE id_atracacao IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_atracacao
    ORDER BY recebido_em DESC, cdtup DESC, id_berco DESC, berco DESC, porto_atracacao DESC,
        apelido_instalacao DESC, complexo_portuario DESC, tipo_autoridade DESC, data_atracacao DESC,
        data_chegada DESC, data_desatracacao DESC, data_inicio_operacao DESC,
        data_termino_operacao DESC, tipo_operacao DESC, nacionalidade_armador DESC,
        flag_mc_operacao DESC, terminal DESC, municipio DESC, uf DESC, sguf DESC,
        regiao_geografica DESC
) = 1

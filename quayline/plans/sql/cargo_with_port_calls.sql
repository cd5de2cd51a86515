WITH latest AS (
    SELECT * FROM calls
    QUALIFY row_number() OVER (
        PARTITION BY id_atracacao
        ORDER BY recebido_em DESC, cdtup DESC, sguf DESC, data_inicio_operacao DESC
    ) = 1
)
SELECT id_carga, e.id_atracacao, origem, destino, sentido, commodity AS cd_mercadoria, peso_bruto,
    peso_liquido, cdtup, sguf, year(work_start)::INTEGER AS ano_inicio_operacao,
    strftime(work_start, '%m') AS mes_inicio_operacao
FROM expanded_cargo e LEFT JOIN latest l ON e.id_atracacao = l.id_atracacao

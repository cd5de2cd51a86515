WITH loadable AS (
    SELECT ano_pasta FROM atracacao GROUP BY ano_pasta
    HAVING max(greatest(0, length(cdtup), length(id_berco), length(uf))) <= 50
        AND max(greatest(
            0, length(berco), length(porto_atracacao), length(tipo_operacao), length(municipio)
        )) <= 100
)
SELECT id_atracacao, cdtup, id_berco, berco, porto_atracacao, berthed AS data_atracacao,
    tipo_operacao, municipio, uf, ano_pasta
FROM calls WHERE ano_pasta = (SELECT max(ano_pasta) FROM loadable)

WITH cells AS (
    SELECT ano_pasta, 'data_chegada' AS column_name, data_chegada AS written, arrived AS parsed
    FROM calls
    UNION ALL SELECT ano_pasta, 'data_atracacao', data_atracacao, berthed FROM calls
    UNION ALL SELECT ano_pasta, 'data_inicio_operacao', data_inicio_operacao, work_start FROM calls
    UNION ALL SELECT ano_pasta, 'data_termino_operacao', data_termino_operacao, work_end FROM calls
    UNION ALL SELECT ano_pasta, 'data_desatracacao', data_desatracacao, unberthed FROM calls
)
SELECT ano_pasta, column_name, count(*) FILTER (written IS NULL) AS null_count,
    count(written) FILTER (parsed IS NULL) AS invalid_count, count(parsed) AS valid_count,
    min(parsed) AS earliest, max(parsed) AS latest
FROM cells GROUP BY ALL

SELECT * EXCLUDE (ano_pasta, recebido_em, arrived, berthed, work_start, work_end, unberthed, events),
    concat_ws(',',
        CASE WHEN id_atracacao IS NULL THEN 'no_id' END,
        CASE WHEN len(events) < list_count([
            data_chegada, data_atracacao, data_inicio_operacao, data_termino_operacao,
            data_desatracacao
        ]) THEN 'bad_time' END,
        CASE WHEN events <> list_sort(events) THEN 'time_order' END,
        CASE WHEN greatest(length(cdtup), length(id_berco), length(uf)) > 50 OR greatest(
            length(berco), length(porto_atracacao), length(tipo_operacao), length(municipio)
        ) > 100 THEN 'too_long' END
    ) AS reasons
FROM (
    SELECT *, list_filter(
        [arrived, berthed, work_start, work_end, unberthed], lambda event: event IS NOT NULL
    ) AS events
    FROM calls
)
WHERE reasons <> ''

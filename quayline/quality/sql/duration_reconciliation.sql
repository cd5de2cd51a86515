WITH compared AS (
    SELECT cdtup,
        unnest([
            't_espera_atracacao', 't_espera_inicio_op', 't_operacao', 't_espera_desatracacao',
            't_atracado', 't_estadia'
        ]) AS duration_name,
        unnest([
            wait_hours, setup_hours, work_hours, leaving_hours, berthed_hours, stay_hours
        ]) * 3600 AS reported,
        date_diff('second',
            unnest([arrived, berthed, work_start, work_end, berthed, arrived]),
            unnest([berthed, work_start, work_end, unberthed, unberthed, unberthed])
        ) AS measured
    FROM calls JOIN durations USING (id_atracacao)
    WHERE cdtup IS NOT NULL
)
SELECT cdtup, duration_name, count(*) AS pair_count, count(reported - measured) AS comparable,
    count(*) FILTER (abs(reported - measured) > 60) AS mismatched,
    count(*) FILTER (reported IS NULL AND measured >= 0) AS recoverable
FROM compared GROUP BY ALL

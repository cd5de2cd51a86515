WITH latest_calls AS (
    SELECT * FROM calls WHERE id_atracacao IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_atracacao
        ORDER BY recebido_em DESC, data_chegada DESC, data_atracacao DESC,
            data_inicio_operacao DESC, data_termino_operacao DESC, data_desatracacao DESC
    ) = 1
),
latest_durations AS (
    SELECT * FROM durations
    QUALIFY row_number() OVER (
        PARTITION BY id_atracacao
        ORDER BY recebido_em DESC, t_espera_atracacao DESC, t_espera_inicio_op DESC,
            t_operacao DESC, t_espera_desatracacao DESC, t_atracado DESC, t_estadia DESC
    ) = 1
),
cells AS (
    SELECT id_atracacao, unnest(range(6)) AS place,
        unnest([
            't_espera_atracacao', 't_espera_inicio_op', 't_operacao', 't_espera_desatracacao',
            't_atracado', 't_estadia'
        ]) AS name,
        unnest([wait_hours, setup_hours, work_hours, leaving_hours, berthed_hours, stay_hours])
            AS reported,
        date_diff('second',
            unnest([arrived, berthed, work_start, work_end, berthed, arrived]),
            unnest([berthed, work_start, work_end, unberthed, unberthed, unberthed])
        ) AS measured
    FROM latest_calls LEFT JOIN latest_durations USING (id_atracacao)
),
filled AS (
    SELECT id_atracacao,
        list(
            CASE WHEN reported >= 0 THEN reported::DECIMAL(18, 6)
                WHEN measured >= 0 THEN (measured / 3600)::DECIMAL(18, 6) END
            ORDER BY place
        ) AS figures,
        string_agg(name, ',' ORDER BY place)
            FILTER (coalesce(reported, -1) < 0 AND measured >= 0) AS names
    FROM cells GROUP BY id_atracacao
)
SELECT id_atracacao, figures[1] AS t_espera_atracacao, figures[2] AS t_espera_inicio_op,
    figures[3] AS t_operacao, figures[4] AS t_espera_desatracacao, figures[5] AS t_atracado,
    figures[6] AS t_estadia, coalesce(names, '') AS restored
FROM filled

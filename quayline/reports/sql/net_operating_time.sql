WITH work AS (
    SELECT id_atracacao, min(work_start) AS work_start, max(work_end) AS work_end
    FROM calls WHERE id_atracacao IS NOT NULL AND work_end > work_start GROUP BY id_atracacao
),
instants AS (
    SELECT id_atracacao, unnest([work_start, work_end]) AS instant FROM work
    UNION SELECT id_atracacao, unnest([stopped, resumed]) FROM stoppages WHERE resumed > stopped
),
slices AS (
    SELECT *, lead(instant) OVER (PARTITION BY id_atracacao ORDER BY instant) AS next_instant,
        EXISTS (
            SELECT 1 FROM stoppages s
            WHERE s.id_atracacao = i.id_atracacao AND stopped <= instant AND resumed > instant
        ) AS is_stopped
    FROM instants i
)
SELECT id_atracacao, sum(date_diff('second', instant, next_instant))::BIGINT AS work_seconds,
    sum(if(is_stopped, date_diff('second', instant, next_instant), 0))::BIGINT AS stopped_seconds,
    work_seconds - stopped_seconds AS net_seconds
FROM work JOIN slices USING (id_atracacao)
WHERE instant >= work_start AND instant < work_end
GROUP BY id_atracacao

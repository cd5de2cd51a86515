WITH instants AS (
    SELECT DISTINCT id_berco, unnest(
        [berthed, unberthed] || range(date_trunc('month', berthed), unberthed, INTERVAL 1 MONTH)
    ) AS instant
    FROM stays
),
slices AS (
    SELECT *, lead(instant) OVER (PARTITION BY id_berco ORDER BY instant) AS next_instant,
        date_trunc('month', instant)::DATE AS month_start
    FROM instants
)
SELECT id_berco, month_start,
    sum(date_diff('second', instant, next_instant))::BIGINT AS occupied_seconds,
    occupied_seconds / (86400 * day(last_day(month_start))) AS occupancy
FROM slices l
WHERE EXISTS (
    SELECT 1 FROM stays s
    WHERE s.id_berco = l.id_berco AND berthed <= instant AND unberthed > instant
)
GROUP BY id_berco, month_start

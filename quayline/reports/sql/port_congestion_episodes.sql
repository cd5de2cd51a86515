WITH instants AS (
    SELECT cdtup, arrived AS instant FROM waits UNION SELECT cdtup, berthed FROM waits
),
levels AS (
    SELECT *, lead(instant) OVER (PARTITION BY cdtup ORDER BY instant) AS next_instant,
        (SELECT count(*) FROM waits w
            WHERE w.cdtup = i.cdtup AND arrived <= instant AND berthed > instant) AS waiting
    FROM instants i
),
episodes AS (
    SELECT *, count(*) FILTER (waiting < 3) OVER (PARTITION BY cdtup ORDER BY instant) AS episode
    FROM levels
)
SELECT cdtup, min(instant) AS started_at, max(next_instant) AS ended_at,
    max(waiting) AS peak_waiting
FROM episodes WHERE waiting >= 3 GROUP BY cdtup, episode

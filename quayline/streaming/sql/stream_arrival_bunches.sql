WITH arrivals AS (
    SELECT cdtup, arrived,
        arrived > lag(arrived) OVER (PARTITION BY cdtup ORDER BY arrived) + INTERVAL 24 HOURS
            AS after_gap
    FROM calls WHERE cdtup IS NOT NULL AND arrived IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY cdtup ORDER BY arrived) AS bunch
    FROM arrivals
)
SELECT cdtup, min(arrived) AS first_arrival, max(arrived) AS last_arrival, count(*) AS call_rows
FROM numbered GROUP BY cdtup, bunch

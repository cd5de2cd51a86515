WITH monthly AS (
    SELECT cdtup, month_start AS busy_month, sum(gross) AS weight
    FROM cargo JOIN call_periods USING (id_atracacao)
    WHERE gross > 0 AND cdtup IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT cdtup, unnest(generate_series(min(busy_month), max(busy_month), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM monthly GROUP BY cdtup
)
SELECT cdtup, month_start, sum(if(busy_month = month_start, weight, 0))::DECIMAL(28, 6) AS tonnes,
    sum(if(year(busy_month) = year(month_start), weight, 0))::DECIMAL(28, 6) AS year_to_date_tonnes,
    sum(if(date_diff('month', busy_month, month_start) < 12, weight, 0))::DECIMAL(28, 6)
        AS trailing_tonnes
FROM calendar JOIN monthly USING (cdtup) WHERE busy_month <= month_start GROUP BY ALL

SELECT cdtup, arrived::DATE AS arrival_day,
    count(*) FILTER (recebido_em <= arrived + INTERVAL 30 DAYS) AS timely_rows,
    count(*) FILTER (recebido_em > arrived + INTERVAL 30 DAYS) AS late_rows
FROM calls WHERE cdtup IS NOT NULL AND arrived IS NOT NULL GROUP BY ALL

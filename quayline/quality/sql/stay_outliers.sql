WITH reported AS (
    SELECT id_atracacao, cdtup, stay_hours
    FROM durations JOIN call_ports USING (id_atracacao) WHERE stay_hours IS NOT NULL
),
quartiles AS (
    SELECT cdtup, list_sort(list(stay_hours))[ceil(count(*) / 4)::BIGINT] AS q1_hours,
        list_sort(list(stay_hours))[ceil(3 * count(*) / 4)::BIGINT] AS q3_hours
    FROM reported GROUP BY cdtup
)
SELECT * FROM reported JOIN quartiles USING (cdtup)
WHERE stay_hours > q3_hours + 1.5 * (q3_hours - q1_hours)
    OR stay_hours < q1_hours - 1.5 * (q3_hours - q1_hours)

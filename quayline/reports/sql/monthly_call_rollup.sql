SELECT ano, mes, ['state', 'region', NULL, 'country'][grouping(regiao_geografica, sguf) + 1]
        AS area_level,
    regiao_geografica, sguf, count(*) AS fact_rows, count(DISTINCT id_atracacao) AS calls,
    avg(wait_hours) AS mean_wait_hours, avg(berthed_hours) AS mean_berthed_hours
FROM (SELECT *, year(work_start)::INTEGER AS ano, month(work_start)::INTEGER AS mes FROM calls)
LEFT JOIN durations USING (id_atracacao)
WHERE work_start IS NOT NULL
GROUP BY ano, mes, ROLLUP (regiao_geografica, sguf)

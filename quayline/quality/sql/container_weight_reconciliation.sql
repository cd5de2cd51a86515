SELECT id_carga, gross_tonnes, count(k.id_carga) AS content_rows,
    sum(content_weight)::DECIMAL(28, 6) AS content_tonnes,
    CASE WHEN content_rows = 0 THEN 'no_contents'
        WHEN gross_tonnes IS NULL OR content_tonnes IS NULL THEN 'unknown'
        WHEN content_tonnes > gross_tonnes THEN 'overweight'
        ELSE 'ok' END AS verdict
FROM (SELECT id_carga, max(gross) AS gross_tonnes FROM cargo WHERE boxed GROUP BY id_carga) c
LEFT JOIN contents k USING (id_carga)
WHERE id_carga IS NOT NULL
GROUP BY id_carga, gross_tonnes

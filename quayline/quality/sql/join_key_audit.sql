WITH parents AS (
    SELECT unnest(['tempos_atracacao', 'paralisacao', 'carga']) AS child_table, id_atracacao AS id
    FROM atracacao
    UNION ALL SELECT 'carga_conteinerizada', id_carga FROM carga
),
children AS (
    SELECT 'tempos_atracacao' AS child_table, id_atracacao AS id FROM tempos_atracacao
    UNION ALL SELECT 'paralisacao', id_atracacao FROM paralisacao
    UNION ALL SELECT 'carga', id_atracacao FROM carga
    UNION ALL SELECT 'carga_conteinerizada', id_carga FROM carga_conteinerizada
),
matched AS (
    SELECT child_table, coalesce(matches, 0) AS matches
    FROM parents
    LEFT JOIN (SELECT *, count(*) AS matches FROM children GROUP BY ALL) USING (child_table, id)
),
orphans AS (
    SELECT * FROM children ANTI JOIN parents USING (child_table, id)
)
SELECT name AS child_table,
    (SELECT count(*) FROM parents WHERE child_table = name) AS parent_rows,
    (SELECT count(*) FROM children WHERE child_table = name) AS child_rows,
    (SELECT count(*) FROM matched WHERE child_table = name AND matches = 0) AS unmatched_parents,
    (SELECT count(*) FROM children WHERE child_table = name AND id IS NULL) AS null_children,
    (SELECT count(id) FROM orphans WHERE child_table = name) AS orphan_children,
    coalesce((SELECT max(matches) FROM matched WHERE child_table = name), 0) AS max_matches,
    coalesce((SELECT sum(greatest(matches, 1)) FROM matched WHERE child_table = name), 0)::BIGINT
        AS left_join_rows
FROM unnest(['tempos_atracacao', 'paralisacao', 'carga', 'carga_conteinerizada']) AS joins(name)

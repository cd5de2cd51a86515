WITH RECURSIVE named AS (
    SELECT DISTINCT id_berco, cdtup, nullif(lower(trim(berco, ' ')), '') AS name
    FROM atracacao WHERE id_berco IS NOT NULL
),
reach(id_berco, other) AS (
    SELECT id_berco, id_berco FROM named
    UNION
    SELECT r.id_berco, b.id_berco
    FROM reach r JOIN named a ON a.id_berco = r.other JOIN named b USING (cdtup, name)
)
SELECT id_berco, min(other) AS canonical_id, count(*) AS code_count FROM reach GROUP BY id_berco

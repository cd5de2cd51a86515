SELECT id_berco, id_atracacao, berthed AS berthed_at, unberthed AS left_at,
    count(*) OVER (PARTITION BY id_berco) AS rows_seen
FROM calls WHERE id_berco IS NOT NULL AND id_atracacao IS NOT NULL AND berthed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_berco ORDER BY berthed DESC, recebido_em DESC, id_atracacao DESC, unberthed DESC
) = 1

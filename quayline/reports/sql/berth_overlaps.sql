SELECT a.id_berco, a.id_atracacao AS first_id, b.id_atracacao AS second_id,
    max(date_diff('second', greatest(a.berthed, b.berthed), least(a.unberthed, b.unberthed)))
        AS overlap_seconds
FROM stays a JOIN stays b ON a.id_berco = b.id_berco AND a.id_atracacao < b.id_atracacao
    AND a.berthed < b.unberthed AND b.berthed < a.unberthed
GROUP BY ALL

SELECT cdtup, id_atracacao, arrived AS arrived_at,
    date_diff('second', arrived, berthed) AS wait_seconds,
    (SELECT count(*) FROM waits o
        WHERE o.cdtup = w.cdtup AND o.id_atracacao <> w.id_atracacao
            AND o.arrived <= w.arrived AND o.berthed > w.arrived) AS ships_waiting,
    (SELECT max(o.berthed) FROM waits o
        WHERE o.cdtup = w.cdtup AND o.berthed < w.arrived) AS last_berthing
FROM waits w

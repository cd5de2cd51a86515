WITH unified AS (
    SELECT DISTINCT cdtup, id_atracacao, stopped, resumed,
        coalesce(CASE WHEN motivo NOT IN (SELECT token FROM missing_tokens) THEN nullif(
            lower(nfc_normalize(trim(replace(split_part(motivo, ':', 1), chr(160), ' '), ' '))), ''
        ) END, 'unknown') AS cause
    FROM stoppages JOIN call_ports USING (id_atracacao) WHERE resumed > stopped
)
SELECT cdtup, cause, count(*) AS stoppages,
    sum(date_diff('second', stopped, resumed))::BIGINT AS lost_seconds,
    (row_number() OVER (PARTITION BY cdtup ORDER BY lost_seconds DESC, cause))::INTEGER AS cause_rank
FROM unified GROUP BY cdtup, cause

WITH sightings AS (
    SELECT id_berco, berthed, berco, terminal FROM calls
    WHERE id_berco IS NOT NULL AND berco IS NOT NULL AND terminal IS NOT NULL
        AND berthed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_berco, berthed ORDER BY berco DESC, terminal DESC) = 1
),
changes AS (
    SELECT * FROM sightings
    QUALIFY [berco, terminal]
        IS DISTINCT FROM lag([berco, terminal]) OVER (PARTITION BY id_berco ORDER BY berthed)
)
SELECT id_berco, (row_number() OVER in_time)::INTEGER AS version_no, berco, terminal,
    berthed AS valid_from, lead(berthed) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id_berco ORDER BY berthed)

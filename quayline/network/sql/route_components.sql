WITH RECURSIVE links AS (
    SELECT origem, destino FROM legs UNION SELECT destino, origem FROM legs
),
reach(place_code, other) AS (
    SELECT place_code, place_code FROM places
    UNION SELECT place_code, destino FROM reach JOIN links ON other = origem
)
SELECT place_code, min(other) AS component_code, count(*) AS component_size
FROM reach GROUP BY place_code

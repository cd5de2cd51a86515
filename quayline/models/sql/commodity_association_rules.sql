WITH members AS (
    SELECT DISTINCT id_carga, cd_mercadoria_conteinerizada AS item FROM carga_conteinerizada
    WHERE id_carga IS NOT NULL AND item IS NOT NULL
),
supported AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS support,
        (SELECT count(DISTINCT id_carga) FROM members) AS baskets
    FROM members
)
SELECT a.item AS antecedent, b.item AS consequent, count(*) AS basket_count,
    count(*) / a.support AS confidence, confidence / (b.support / a.baskets) AS lift
FROM supported a JOIN supported b ON a.id_carga = b.id_carga AND a.item <> b.item
GROUP BY a.item, b.item, a.support, b.support, a.baskets
HAVING count(*) >= 3 AND count(*) * 10000 >= a.baskets AND count(*) * 10 >= a.support

WITH ranked AS (
    SELECT commodity, sum(net) AS weight, row_number() OVER heaviest AS place,
        sum(sum(net)) OVER heaviest AS so_far, sum(sum(net)) OVER () AS everything
    FROM expanded_cargo WHERE commodity IS NOT NULL AND net > 0 GROUP BY commodity
    WINDOW heaviest AS (ORDER BY sum(net) DESC, commodity)
)
SELECT commodity AS cd_mercadoria, weight::DECIMAL(28, 6) AS net_tonnes,
    place::INTEGER AS commodity_rank, so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
    CASE WHEN so_far - weight < 0.8 * everything THEN 'A'
        WHEN so_far - weight < 0.95 * everything THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked

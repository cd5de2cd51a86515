SELECT ano_pasta, least(origem, destino) AS place_a, greatest(origem, destino) AS place_b,
    count(*) AS cargo_rows, sum(if(origem < destino, gross, 0))::DECIMAL(28, 6) AS tonnes_a_to_b,
    sum(if(origem > destino, gross, 0))::DECIMAL(28, 6) AS tonnes_b_to_a,
    sum(if(origem < destino, gross, -gross))::DECIMAL(28, 6) AS imbalance_tonnes
FROM cargo WHERE origem <> destino AND gross > 0 GROUP BY ALL

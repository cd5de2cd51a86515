SELECT id_carga, id_atracacao, origem, destino, commodity AS cd_mercadoria, tipo_navegacao,
    natureza_carga, sentido, acondicionamento, teu, peso_bruto, boxed AS conteinerizada,
    peso_conteinerizado, peso_liquido
FROM expanded_cargo

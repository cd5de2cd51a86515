SELECT id_atracacao,
    CASE WHEN NOT list_contains(placeholders, COLUMNS('^t_')) THEN COLUMNS('^t_') END,
    ano_pasta
FROM tempos_atracacao, placeholders

SELECT line_id, texts[5] AS price, texts[6] AS qt, numbers[5] AS eur_per_mwh, numbers[6] AS mw
FROM ${tape_line_fields}

-- uses: stored_sheet AS delivery, valid_rows
SELECT DISTINCT codigo_brecha, codigo_usuario, tipo_dato_expuesto FROM valid_rows

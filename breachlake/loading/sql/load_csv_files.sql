-- uses: staged_files AS delivery, model_tables, named_keys, loaded_rows
SELECT tabla, count(lote) AS registros
FROM model_tables
LEFT JOIN (SELECT tabla, lote FROM named_keys
           UNION ALL SELECT 'brecha_usuario_tipo_dato', lote FROM loaded_rows) USING (tabla)
GROUP BY tabla

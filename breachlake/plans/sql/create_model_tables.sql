-- uses: model_columns, declared_foreign_keys, stored_counts
SELECT tabla, string_agg(columna, ',' ORDER BY lugar) AS columnas,
       string_agg(columna, ',' ORDER BY lugar)
           FILTER (lugar <= if(tabla = 'brecha_usuario_tipo_dato', 3, 1)) AS llave_primaria,
       (SELECT count(*) FROM declared_foreign_keys WHERE tabla = model_columns.tabla)::INTEGER
           AS llaves_foraneas,
       registros
FROM model_columns JOIN stored_counts USING (tabla)
GROUP BY model_columns.tabla, registros

-- uses: staged_files AS delivery, valid_rows
SELECT archivo, num_linea, codigo_brecha, codigo_usuario, tipo_dato_expuesto, costo_estimado_total,
       fecha_notificacion_usuario
FROM valid_rows JOIN (SELECT id_fila, archivo, num_linea FROM delivery) USING (id_fila)

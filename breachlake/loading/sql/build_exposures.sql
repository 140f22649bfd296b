-- uses: stored_sheet AS delivery, numbered_rows, loaded_rows
SELECT id_brecha_seguridad, id_usuario, id_tipo_dato_expuesto, id_organizacion,
       fecha_notificacion_usuario
FROM numbered_rows SEMI JOIN loaded_rows USING (id_fila)

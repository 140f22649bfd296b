-- uses: stored_sheet AS delivery, merged_rows
SELECT codigo_brecha, codigo_usuario, tipo_dato_expuesto, nombre_organizacion,
       fecha_notificacion_usuario, brecha_nueva, usuario_nuevo
FROM merged_rows

-- uses: stored_sheet AS delivery, judged_rows
SELECT id_fila, tamano_empleados_organizacion, registros_afectados_total, costo_estimado_total,
       fecha_ocurrencia, fecha_deteccion, fecha_registro_usuario, fecha_notificacion_usuario,
       email_hash_usuario, nivel_severidad, nivel_sensibilidad, valida
FROM judged_rows

SELECT codigo_brecha, id_usuario, id_tipo_dato_expuesto, fecha_deteccion_brecha,
       fecha_notificacion_usuario,
       date_diff('day', fecha_notificacion_usuario, fecha_deteccion_brecha)::INTEGER AS dias_antes
FROM brecha_usuario_tipo_dato JOIN brecha_seguridad USING (id_brecha_seguridad)
WHERE dias_antes > 0

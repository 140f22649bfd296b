SELECT id_brecha_seguridad, codigo_brecha, id_organizacion, fecha_deteccion_brecha
FROM brecha_seguridad ANTI JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad)

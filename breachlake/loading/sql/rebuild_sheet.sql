SELECT nombre_organizacion,
       nombre_sector_economico AS sector_organizacion,
       sede.nombre_pais AS pais_organizacion,
       tamano_empleado_organizacion::VARCHAR AS tamano_empleados_organizacion,
       codigo_brecha,
       fecha_ocurrencia_brecha::VARCHAR AS fecha_ocurrencia,
       fecha_deteccion_brecha::VARCHAR AS fecha_deteccion,
       nombre_vector_ataque AS vector_ataque,
       nombre_severidad_incidente AS severidad_incidente,
       registros_afectados_total_brecha::VARCHAR AS registros_afectados_total,
       costo_estimado_total_brecha::VARCHAR AS costo_estimado_total,
       codigo_usuario, pseudonimo_usuario, email_hash_usuario,
       residencia.nombre_pais AS pais_residencia_usuario,
       fecha_registro_usuario::VARCHAR AS fecha_registro_usuario,
       nombre_tipo_dato_expuesto AS tipo_dato_expuesto,
       nombre_categoria_sensibilidad AS categoria_sensibilidad_dato,
       fecha_notificacion_usuario::VARCHAR AS fecha_notificacion_usuario
FROM brecha_usuario_tipo_dato
JOIN organizacion USING (id_organizacion)
JOIN sector_economico USING (id_sector_economico)
JOIN pais AS sede ON sede.id_pais = id_pais_organizacion
JOIN brecha_seguridad USING (id_brecha_seguridad)
JOIN vector_ataque USING (id_vector_ataque)
JOIN severidad_incidente USING (id_severidad_incidente)
JOIN usuario USING (id_usuario)
JOIN pais AS residencia ON residencia.id_pais = id_pais_residencia_usuario
JOIN tipo_dato_expuesto USING (id_tipo_dato_expuesto)
JOIN categoria_sensibilidad USING (id_categoria_sensibilidad)

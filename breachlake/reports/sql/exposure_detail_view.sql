-- uses: sensitivities
SELECT codigo_usuario, pseudonimo_usuario, codigo_brecha, nombre_organizacion,
       nombre_tipo_dato_expuesto, nombre_categoria_sensibilidad, nivel_categoria_sensibilidad,
       fecha_deteccion_brecha, fecha_notificacion_usuario
FROM brecha_usuario_tipo_dato
NATURAL JOIN organizacion
NATURAL JOIN sensitivities
JOIN brecha_seguridad USING (id_brecha_seguridad)
JOIN usuario USING (id_usuario)

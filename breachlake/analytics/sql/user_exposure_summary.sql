-- uses: sensitivities
SELECT codigo_usuario, count(DISTINCT id_brecha_seguridad) AS brechas,
       count(DISTINCT id_brecha_seguridad || '/' || id_tipo_dato_expuesto) AS exposiciones,
       max(nivel_categoria_sensibilidad) AS nivel_maximo,
       min(fecha_notificacion_usuario) AS primera_notificacion,
       max(fecha_notificacion_usuario) AS ultima_notificacion
FROM usuario
LEFT JOIN brecha_usuario_tipo_dato USING (id_usuario)
LEFT JOIN sensitivities USING (id_tipo_dato_expuesto)
GROUP BY ALL

SELECT id_brecha_seguridad, id_usuario, count(DISTINCT fecha_notificacion_usuario) AS fechas,
       min(fecha_notificacion_usuario) AS primera, max(fecha_notificacion_usuario) AS ultima
FROM brecha_usuario_tipo_dato
GROUP BY ALL HAVING primera < ultima

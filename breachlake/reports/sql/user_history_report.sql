-- uses: exposure_view_for_user
SELECT codigo_brecha, nombre_tipo_dato_expuesto, nombre_categoria_sensibilidad, nombre_organizacion,
       fecha_notificacion_usuario
FROM exposure_view_for_user
ORDER BY 5 NULLS LAST, 1, 2, 4

-- uses: exposure_detail_view
SELECT nombre_organizacion, codigo_brecha, fecha_deteccion_brecha, codigo_usuario,
       nombre_tipo_dato_expuesto, nombre_categoria_sensibilidad, fecha_notificacion_usuario
FROM exposure_detail_view
ORDER BY 2, 4, 5, 7 NULLS LAST, 1
LIMIT 20

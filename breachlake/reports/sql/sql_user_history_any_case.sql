-- uses: exposure_detail_view
SELECT codigo_brecha, nombre_tipo_dato_expuesto, nombre_categoria_sensibilidad, nombre_organizacion,
       fecha_notificacion_usuario
FROM exposure_detail_view WHERE lower(strip_accents(codigo_usuario)) = 'us-002823'
ORDER BY 5 NULLS LAST, 1, 2, 4

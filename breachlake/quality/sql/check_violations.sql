SELECT 'severidad_incidente' AS tabla, 'ck_severidad_incidente_nivel' AS restriccion,
       count(*) AS revisadas,
       count(*) FILTER (nivel_severidad_incidente NOT IN (1, 2, 3, 4)) AS filas
FROM severidad_incidente
UNION ALL
SELECT 'categoria_sensibilidad', 'ck_categoria_sensibilidad_nivel', count(*),
       count(*) FILTER (nivel_categoria_sensibilidad NOT IN (1, 2, 3, 4))
FROM categoria_sensibilidad
UNION ALL
SELECT 'organizacion', 'ck_organizacion_tamano', count(*),
       count(*) FILTER (tamano_empleado_organizacion < 1)
FROM organizacion
UNION ALL
SELECT 'brecha_seguridad', unnest(['ck_brecha_fechas', 'ck_brecha_registros', 'ck_brecha_costo']),
       count(*),
       unnest([count(*) FILTER (fecha_ocurrencia_brecha > fecha_deteccion_brecha),
               count(*) FILTER (registros_afectados_total_brecha < 0),
               count(*) FILTER (costo_estimado_total_brecha < 0)])
FROM brecha_seguridad
UNION ALL
SELECT 'usuario', 'ck_usuario_email_hash', count(*),
       count(*) FILTER (NOT regexp_full_match(email_hash_usuario, '[0-9a-f]{32}'))
FROM usuario

-- One row per stored row of the model, with its natural key if it has one.
SELECT 'sector_economico' AS tabla, nombre_sector_economico AS llave FROM sector_economico
UNION ALL SELECT 'pais', nombre_pais FROM pais
UNION ALL SELECT 'vector_ataque', nombre_vector_ataque FROM vector_ataque
UNION ALL SELECT 'severidad_incidente', nombre_severidad_incidente FROM severidad_incidente
UNION ALL SELECT 'categoria_sensibilidad', nombre_categoria_sensibilidad FROM categoria_sensibilidad
UNION ALL SELECT 'tipo_dato_expuesto', nombre_tipo_dato_expuesto FROM tipo_dato_expuesto
UNION ALL SELECT 'organizacion', nombre_organizacion FROM organizacion
UNION ALL SELECT 'brecha_seguridad', codigo_brecha FROM brecha_seguridad
UNION ALL SELECT 'usuario', codigo_usuario FROM usuario
UNION ALL SELECT 'brecha_usuario_tipo_dato', NULL FROM brecha_usuario_tipo_dato

SELECT id_brecha_seguridad, codigo_brecha, nombre_organizacion, nombre_sector_economico,
       nombre_pais AS pais_organizacion, nombre_vector_ataque, nombre_severidad_incidente,
       nivel_severidad_incidente, fecha_ocurrencia_brecha, fecha_deteccion_brecha,
       date_diff('day', fecha_ocurrencia_brecha, fecha_deteccion_brecha)::INTEGER
           AS dias_hasta_deteccion,
       registros_afectados_total_brecha, costo_estimado_total_brecha
FROM brecha_seguridad
NATURAL JOIN organizacion
NATURAL JOIN sector_economico
NATURAL JOIN vector_ataque
NATURAL JOIN severidad_incidente
JOIN pais ON id_pais = id_pais_organizacion

WITH cases AS (
    SELECT nombre_organizacion,
           min(fecha_notificacion_usuario - fecha_deteccion_brecha)::INTEGER AS dias
    FROM brecha_seguridad
    NATURAL JOIN organizacion
    JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad)
    GROUP BY nombre_organizacion, id_brecha_seguridad, id_usuario, id_tipo_dato_expuesto
)
SELECT nombre_organizacion, count(*) AS casos, count(*) - count(dias) AS sin_notificar,
       list(dias ORDER BY dias NULLS LAST)[(count(dias) + 1) // 2] AS dias_p50,
       list(dias ORDER BY dias NULLS LAST)[(9 * count(dias) + 9) // 10] AS dias_p90,
       max(dias) AS dias_maximo
FROM cases GROUP BY nombre_organizacion

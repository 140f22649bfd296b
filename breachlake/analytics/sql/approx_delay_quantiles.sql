SELECT nombre_vector_ataque, count(*) AS filas,
       list(dias ORDER BY dias)[(count(*) + 1) // 2] AS dias_p50,
       list(dias ORDER BY dias)[(9 * count(*) + 9) // 10] AS dias_p90,
       list(dias ORDER BY dias)[(99 * count(*) + 99) // 100] AS dias_p99
FROM (SELECT nombre_vector_ataque,
             date_diff('day', fecha_ocurrencia_brecha, fecha_notificacion_usuario)::INTEGER AS dias
      FROM brecha_seguridad
      NATURAL JOIN vector_ataque
      JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad))
WHERE dias IS NOT NULL
GROUP BY nombre_vector_ataque

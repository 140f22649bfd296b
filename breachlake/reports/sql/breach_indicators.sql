-- The three indicators of every id that a breach has or an exposure mentions.
-- uses: sensitivities
SELECT id_brecha_seguridad, codigo_brecha,
       date_diff('day', fecha_ocurrencia_brecha, fecha_deteccion_brecha)::INTEGER
           AS dias_hasta_deteccion,
       count(DISTINCT id_usuario)::INTEGER AS usuarios_afectados,
       count(*) FILTER (nivel_categoria_sensibilidad = 4) > 0 AS expuso_dato_critico
FROM brecha_seguridad
FULL JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad)
LEFT JOIN sensitivities USING (id_tipo_dato_expuesto)
GROUP BY ALL

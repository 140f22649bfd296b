-- uses: victims
SELECT codigo_usuario, fecha_registro_usuario, count(*) AS brechas,
       count(*) FILTER (fecha_registro_usuario > fecha_ocurrencia_brecha) AS ocurridas_antes,
       count(*) FILTER (fecha_registro_usuario > fecha_deteccion_brecha) AS detectadas_antes
FROM victims JOIN brecha_seguridad USING (id_brecha_seguridad) JOIN usuario USING (id_usuario)
GROUP BY ALL HAVING ocurridas_antes > 0

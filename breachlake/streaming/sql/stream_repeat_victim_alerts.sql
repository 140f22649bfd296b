-- uses: stored_sheet AS delivery, valid_rows, victims
SELECT codigo_usuario, llegada.codigo_brecha, count(DISTINCT otra.codigo_brecha) AS otras_brechas,
       max(fecha_deteccion_brecha) AS ultima_deteccion
FROM valid_rows AS llegada
JOIN usuario USING (codigo_usuario)
JOIN victims USING (id_usuario)
JOIN brecha_seguridad AS otra USING (id_brecha_seguridad)
WHERE nivel_sensibilidad = 4 AND otra.codigo_brecha <> llegada.codigo_brecha
GROUP BY ALL

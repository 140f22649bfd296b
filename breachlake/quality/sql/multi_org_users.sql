SELECT codigo_usuario, count(DISTINCT nombre_organizacion) AS organizaciones,
       list(DISTINCT nombre_organizacion ORDER BY nombre_organizacion) AS nombres, count(*) AS filas
FROM sabana
WHERE length(codigo_usuario) > 0 AND length(nombre_organizacion) > 0
GROUP BY ALL HAVING organizaciones > 1

SELECT columna, valor, count(*) AS filas_estimadas
FROM (UNPIVOT brecha_usuario_tipo_dato ON COLUMNS('^id_') INTO NAME columna VALUE valor)
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM brecha_usuario_tipo_dato)

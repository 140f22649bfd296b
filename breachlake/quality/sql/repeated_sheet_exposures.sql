-- uses: stored_sheet AS delivery, valid_rows
SELECT codigo_brecha, codigo_usuario, tipo_dato_expuesto, count(*) AS filas,
       count(DISTINCT lote) AS lotes, count(DISTINCT fecha_notificacion_usuario) AS fechas,
       min(id_fila) AS primera_fila,
       first(fecha_notificacion_usuario ORDER BY id_fila) AS fecha_primera_fila
FROM valid_rows
GROUP BY ALL HAVING filas > 1

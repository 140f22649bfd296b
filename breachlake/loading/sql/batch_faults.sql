-- Per batch of the stored sheet, its rows with each kind of fault.
-- uses: stored_sheet AS delivery, judged_rows
SELECT fila.lote, count(*) AS filas, count(*) FILTER (NOT valida) AS invalidas,
       count(*) FILTER (texto.severidad_incidente IS NOT NULL AND nivel_severidad IS NULL
                        OR texto.categoria_sensibilidad_dato IS NOT NULL
                           AND nivel_sensibilidad IS NULL) AS con_etiqueta_desconocida,
       count(*) FILTER (valida AND fila.fecha_notificacion_usuario < fila.fecha_deteccion)
           AS notificaciones_antes_de_deteccion
FROM judged_rows AS fila JOIN delivery AS texto USING (id_fila)
GROUP BY ALL

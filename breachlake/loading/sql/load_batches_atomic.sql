-- uses: batch_faults
WITH loaded AS (
    SELECT *,
           nombre_organizacion = first(nombre_organizacion) OVER (
               PARTITION BY codigo_brecha ORDER BY lote, id_fila)
           AND nombre_organizacion = first(nombre_organizacion) OVER (
               PARTITION BY codigo_usuario ORDER BY lote, id_fila) AS califica
    FROM judged_rows
    WHERE lote IN (SELECT lote FROM batch_faults WHERE invalidas = 0)
)
SELECT intento.lote, filas, invalidas AS filas_invalidas,
       CASE WHEN con_etiqueta_desconocida > 0 THEN 'etiqueta_desconocida'
            WHEN invalidas > 0 THEN 'valor_invalido' ELSE 'cargado' END AS estado,
       count(DISTINCT nombre_organizacion) AS organizaciones,
       count(DISTINCT codigo_brecha) AS brechas,
       count(DISTINCT codigo_usuario) AS usuarios,
       count(DISTINCT [codigo_brecha, codigo_usuario, tipo_dato_expuesto]) FILTER (califica)
           AS exposiciones
FROM batch_faults AS intento LEFT JOIN loaded ON loaded.lote <= intento.lote
GROUP BY ALL

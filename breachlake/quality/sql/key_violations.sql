-- Outside the exposures every id, text and level is a key of its own.
-- uses: model_columns, model_cells
WITH declared AS (
    SELECT tabla, columna AS columnas FROM model_columns
    WHERE tabla <> 'brecha_usuario_tipo_dato'
      AND (lugar = 1 OR ancho IS NOT NULL OR columna LIKE 'nivel%')
    UNION ALL VALUES
        ('brecha_seguridad', 'id_brecha_seguridad,id_organizacion'),
        ('usuario', 'id_usuario,id_organizacion'),
        ('brecha_usuario_tipo_dato', 'id_brecha_seguridad,id_usuario,id_tipo_dato_expuesto')
), key_values AS (
    SELECT tabla, columnas, list(valor ORDER BY columna) AS llave
    FROM (SELECT *, unnest(string_split(columnas, ',')) AS columna FROM declared)
    JOIN model_cells USING (tabla, columna)
    GROUP BY tabla, columnas, fila
), repeated AS (
    SELECT tabla, columnas, count(*) AS veces FROM key_values
    GROUP BY tabla, columnas, llave HAVING veces > 1
)
SELECT tabla, columnas, count(veces) AS llaves_repetidas, coalesce(sum(veces), 0)::BIGINT AS filas
FROM declared LEFT JOIN repeated USING (tabla, columnas)
GROUP BY ALL

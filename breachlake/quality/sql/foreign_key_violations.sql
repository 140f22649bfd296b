-- uses: declared_foreign_keys, model_cells
WITH parts AS (
    SELECT *, unnest(string_split(columnas, ',')) AS columna,
           generate_subscripts(string_split(columnas, ','), 1) AS lugar
    FROM declared_foreign_keys
), referring AS (
    SELECT tabla, columnas, list(valor ORDER BY lugar) AS llave
    FROM parts JOIN model_cells USING (tabla, columna)
    GROUP BY tabla, columnas, fila
), referred AS (
    SELECT parts.tabla, columnas, list(valor ORDER BY lugar) AS llave
    FROM parts JOIN model_cells AS padre
      ON padre.tabla = referida AND padre.columna = if(lugar = 1, 'id_' || referida, parts.columna)
    GROUP BY parts.tabla, columnas, fila
)
SELECT tabla, columnas, referida, count(llave) AS filas, count(DISTINCT llave) AS llaves
FROM declared_foreign_keys
LEFT JOIN (FROM referring ANTI JOIN referred USING (tabla, columnas, llave)) USING (tabla, columnas)
GROUP BY ALL

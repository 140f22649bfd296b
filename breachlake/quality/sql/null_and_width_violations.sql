-- uses: model_columns, model_cells, stored_counts
SELECT tabla, columna, registros - count(valor) AS nulos, ancho,
       count(*) FILTER (length(valor) > ancho) AS largos
FROM model_columns JOIN stored_counts USING (tabla) LEFT JOIN model_cells USING (tabla, columna)
GROUP BY tabla, columna, ancho, registros

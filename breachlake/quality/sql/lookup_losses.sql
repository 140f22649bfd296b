-- uses: sheet_cells, key_columns, stored_rows
SELECT columna, count(id_fila) - count(valor) AS nulas, count(llave) AS encontradas,
       count(valor) - count(llave) AS perdidas,
       count(DISTINCT valor) - count(DISTINCT llave) AS valores_perdidos
FROM key_columns
LEFT JOIN sheet_cells USING (columna)
LEFT JOIN (SELECT DISTINCT * FROM stored_rows) AS guardada
       ON guardada.tabla = key_columns.tabla AND llave = valor
GROUP BY columna

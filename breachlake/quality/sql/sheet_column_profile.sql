-- uses: stored_sheet AS delivery, typed_rows, sheet_cells
WITH typed_cells AS (
    UNPIVOT (SELECT id_fila, COLUMNS(* EXCLUDE (id_fila, lote))::VARCHAR FROM typed_rows)
    ON COLUMNS(* EXCLUDE id_fila) INTO NAME columna VALUE con_tipo
)
SELECT lote, columna, count(*) AS filas,
       count(*) FILTER (valor IS NULL) AS nulos,
       count(*) FILTER (valor = '') AS vacios,
       count(*) FILTER (valor <> '' AND con_tipo IS NULL) AS sin_forma,
       count(DISTINCT valor) AS distintos,
       max(length(valor))::INTEGER AS largo_maximo
FROM sheet_cells LEFT JOIN typed_cells USING (id_fila, columna)
GROUP BY ALL

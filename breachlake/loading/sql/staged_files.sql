-- The delivery that is kept as batch files, in the shape of the stored sheet.
-- uses: csv_stage_rows
SELECT row_number() OVER (ORDER BY archivo, num_linea) AS id_fila, 1 AS lote, * FROM csv_stage_rows

-- The stored sheet in the order in which a batch-by-batch load meets its rows.
SELECT * REPLACE (row_number() OVER (ORDER BY lote, id_fila) AS id_fila) FROM sabana

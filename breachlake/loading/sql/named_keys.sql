-- Every natural key that a valid row names, with the first batch that names it.
-- uses: valid_rows, key_columns
SELECT tabla, llave, min(lote) AS lote
FROM (UNPIVOT (SELECT lote, COLUMNS(* EXCLUDE lote)::VARCHAR FROM valid_rows)
      ON COLUMNS(* EXCLUDE lote) INTO NAME columna VALUE llave)
JOIN key_columns USING (columna)
GROUP BY ALL

-- Every line but the first of its file, with a comma in place of the line's end.
SELECT archivo, num_linea, regexp_replace(linea, '\r$', '') || ',' AS texto
FROM lote_csv
QUALIFY num_linea > min(num_linea) OVER (PARTITION BY archivo)

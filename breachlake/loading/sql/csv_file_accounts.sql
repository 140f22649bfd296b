-- uses: staged_files AS delivery, judged_rows
SELECT archivo, lineas_de_datos,
       if(aceptado, 0, lineas_de_datos) AS por_encabezado,
       if(aceptado, lineas_de_datos - count(valida), 0) AS mal_formadas,
       count(*) FILTER (NOT valida) AS invalidas,
       count(*) FILTER (valida) AS validas
FROM csv_header_gate LEFT JOIN delivery USING (archivo) LEFT JOIN judged_rows USING (id_fila)
GROUP BY archivo, lineas_de_datos, aceptado

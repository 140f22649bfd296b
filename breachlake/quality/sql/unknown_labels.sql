-- uses: sheet_cells
SELECT columna, count(valor) AS filas,
       string_agg(DISTINCT valor, ', ' ORDER BY valor) AS desconocidos,
       count(valor) = 0 AS pasa
FROM (VALUES ('severidad_incidente'), ('categoria_sensibilidad_dato')) AS labeled(columna)
LEFT JOIN (FROM sheet_cells WHERE valor NOT IN ('Baja', 'Media', 'Alta', 'Critica', 'Crítica'))
     USING (columna)
GROUP BY columna

-- uses: model_tables, stored_rows
SELECT tabla, count(stored_rows.tabla) AS registros
FROM model_tables LEFT JOIN stored_rows USING (tabla)
GROUP BY tabla

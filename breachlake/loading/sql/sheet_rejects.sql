-- uses: stored_sheet AS delivery, judged_rows, loaded_rows
SELECT id_fila, lote, if(sin_forma IS NULL, 'fuera_de_rango', 'sin_forma') AS motivo,
       coalesce(sin_forma, fuera_de_rango) AS columna
FROM judged_rows WHERE NOT valida
UNION ALL BY NAME
SELECT id_fila, lote,
       CASE WHEN nombre_organizacion <> de_brecha THEN 'codigo_brecha'
            WHEN nombre_organizacion <> de_usuario THEN 'codigo_usuario' END AS columna,
       if(columna IS NULL, 'repetida', 'otra_organizacion') AS motivo
FROM owned_rows ANTI JOIN loaded_rows USING (id_fila)

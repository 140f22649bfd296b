-- Valid rows with the organization that the first row of their breach and of their user names.
-- uses: valid_rows
SELECT *,
       first(nombre_organizacion) OVER (PARTITION BY codigo_brecha ORDER BY id_fila) AS de_brecha,
       first(nombre_organizacion) OVER (PARTITION BY codigo_usuario ORDER BY id_fila) AS de_usuario
FROM valid_rows

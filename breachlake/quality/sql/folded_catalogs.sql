-- strip_accents equals dropping the marks of the canonical decomposition for Latin scripts.
-- uses: sheet_cells, key_columns
SELECT tabla AS catalogo, lower(strip_accents(valor)) AS clave,
       first(valor ORDER BY id_fila, columna = 'pais_residencia_usuario') AS nombre,
       count(DISTINCT valor) AS grafias, count(*) AS apariciones
FROM sheet_cells JOIN key_columns USING (columna)
WHERE valor <> ''
  AND tabla IN ('organizacion', 'sector_economico', 'pais', 'vector_ataque', 'tipo_dato_expuesto')
GROUP BY ALL

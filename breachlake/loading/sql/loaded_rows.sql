-- The valid rows that become exposures of an empty model.
-- uses: owned_rows
SELECT * FROM owned_rows
WHERE nombre_organizacion = de_brecha AND nombre_organizacion = de_usuario
QUALIFY id_fila = min(id_fila) OVER (PARTITION BY codigo_brecha, codigo_usuario, tipo_dato_expuesto)

-- uses: stored_sheet AS delivery, numbered_rows
SELECT id_tipo_dato_expuesto, tipo_dato_expuesto AS nombre_tipo_dato_expuesto,
       id_categoria_sensibilidad
FROM numbered_rows
QUALIFY id_fila = min(id_fila) OVER (PARTITION BY tipo_dato_expuesto)

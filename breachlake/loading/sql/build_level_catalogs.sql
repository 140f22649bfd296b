-- uses: stored_sheet AS delivery, numbered_rows
SELECT 'severidad_incidente' AS catalogo, id_severidad_incidente AS id,
       severidad_incidente AS nombre, nivel_severidad AS nivel
FROM numbered_rows
UNION
SELECT 'categoria_sensibilidad', id_categoria_sensibilidad, categoria_sensibilidad_dato,
       nivel_sensibilidad
FROM numbered_rows

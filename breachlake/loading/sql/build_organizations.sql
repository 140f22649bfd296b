-- uses: stored_sheet AS delivery, numbered_rows
SELECT id_organizacion, nombre_organizacion, id_sector_economico, id_pais_organizacion,
       tamano_empleados_organizacion AS tamano_empleado_organizacion
FROM numbered_rows
QUALIFY id_fila = min(id_fila) OVER (PARTITION BY nombre_organizacion)

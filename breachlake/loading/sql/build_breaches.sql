-- uses: stored_sheet AS delivery, numbered_rows
SELECT id_brecha_seguridad, codigo_brecha, id_organizacion, id_vector_ataque,
       id_severidad_incidente,
       fecha_ocurrencia AS fecha_ocurrencia_brecha,
       fecha_deteccion AS fecha_deteccion_brecha,
       registros_afectados_total AS registros_afectados_total_brecha,
       costo_estimado_total AS costo_estimado_total_brecha
FROM numbered_rows
QUALIFY id_fila = min(id_fila) OVER (PARTITION BY codigo_brecha)

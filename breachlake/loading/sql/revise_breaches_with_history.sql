-- uses: stored_sheet AS delivery, valid_rows
WITH reports AS (
    SELECT id_brecha_seguridad, codigo_brecha, nivel_severidad_incidente AS nivel_severidad,
           registros_afectados_total_brecha AS registros, costo_estimado_total_brecha AS costo,
           NULL::INTEGER AS desde_lote
    FROM brecha_seguridad LEFT JOIN severidad_incidente USING (id_severidad_incidente)
    UNION ALL
    SELECT id_brecha_seguridad, codigo_brecha, nivel_severidad, registros_afectados_total,
           costo_estimado_total, lote
    FROM valid_rows JOIN brecha_seguridad USING (codigo_brecha)
    QUALIFY id_fila = min(id_fila) OVER (PARTITION BY codigo_brecha, lote)
), changes AS (
    SELECT * FROM reports
    WINDOW earlier AS (PARTITION BY id_brecha_seguridad ORDER BY desde_lote NULLS FIRST)
    QUALIFY (nivel_severidad = lag(nivel_severidad) OVER earlier
             AND registros = lag(registros) OVER earlier
             AND costo = lag(costo) OVER earlier) IS NOT TRUE
)
SELECT id_brecha_seguridad, (row_number() OVER versions)::INTEGER AS version, codigo_brecha,
       nivel_severidad, registros, costo, desde_lote, lead(desde_lote) OVER versions AS hasta_lote
FROM changes
WINDOW versions AS (PARTITION BY id_brecha_seguridad ORDER BY desde_lote NULLS FIRST)

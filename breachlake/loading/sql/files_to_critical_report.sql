-- uses: staged_files AS delivery, loaded_rows
WITH breaches AS (
    FROM valid_rows QUALIFY id_fila = min(id_fila) OVER (PARTITION BY codigo_brecha)
), type_levels AS (
    SELECT tipo_dato_expuesto, first(nivel_sensibilidad ORDER BY id_fila) AS nivel
    FROM valid_rows GROUP BY ALL
), critical AS (
    SELECT codigo_brecha, count(DISTINCT codigo_usuario) AS usuarios_afectados
    FROM loaded_rows JOIN type_levels USING (tipo_dato_expuesto)
    GROUP BY ALL HAVING max(nivel) = 4
)
SELECT nombre_organizacion, codigo_brecha, fecha_deteccion AS fecha_deteccion_brecha,
       vector_ataque AS nombre_vector_ataque, usuarios_afectados
FROM breaches JOIN critical USING (codigo_brecha)
WHERE nivel_severidad >= 3 AND fecha_deteccion BETWEEN '2025-10-02' AND '2026-10-02'
ORDER BY usuarios_afectados DESC, codigo_brecha

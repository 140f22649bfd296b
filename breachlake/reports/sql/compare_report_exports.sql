-- uses: ever_critical
SELECT *,
       CASE WHEN fecha_deteccion_brecha < '2025-10-07' THEN 'solo_anterior'
            WHEN fecha_deteccion_brecha > '2026-10-02' THEN 'solo_posterior'
            ELSE 'ambos' END AS estado
FROM ever_critical WHERE fecha_deteccion_brecha BETWEEN '2025-10-02' AND '2026-10-07'

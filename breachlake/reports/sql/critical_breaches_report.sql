-- uses: ever_critical
SELECT * FROM ever_critical WHERE fecha_deteccion_brecha BETWEEN '2025-10-02' AND '2026-10-02'
ORDER BY usuarios_afectados DESC, codigo_brecha

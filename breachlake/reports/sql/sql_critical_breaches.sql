-- uses: ever_critical
SELECT * FROM ever_critical WHERE fecha_deteccion_brecha BETWEEN '2023-02-28' AND '2024-02-29'
ORDER BY usuarios_afectados DESC, codigo_brecha

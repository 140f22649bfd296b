-- uses: critical_breaches_report
SELECT * FROM critical_breaches_report ORDER BY usuarios_afectados DESC, codigo_brecha

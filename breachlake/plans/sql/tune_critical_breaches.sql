-- uses: critical_breaches_report
SELECT unnest(['base', 'por_brecha']) AS diseno, * FROM critical_breaches_report

-- uses: breach_detail_view
SELECT * FROM breach_detail_view ORDER BY dias_hasta_deteccion DESC, codigo_brecha LIMIT 10

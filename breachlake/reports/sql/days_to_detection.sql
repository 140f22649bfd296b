-- uses: breach_indicators
SELECT id_brecha_seguridad, dias_hasta_deteccion FROM breach_indicators

-- uses: breach_indicators
SELECT id_brecha_seguridad, usuarios_afectados FROM breach_indicators

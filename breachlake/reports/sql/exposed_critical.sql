-- uses: breach_indicators
SELECT id_brecha_seguridad, expuso_dato_critico FROM breach_indicators

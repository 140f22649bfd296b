-- uses: breach_indicators
SELECT * EXCLUDE id_brecha_seguridad FROM breach_indicators WHERE codigo_brecha = 'BR-00001'

-- uses: key_columns
SELECT tabla FROM key_columns UNION SELECT 'brecha_usuario_tipo_dato'

-- uses: stored_counts
SELECT tabla, registros,
       MAP {'severidad_incidente': 4, 'categoria_sensibilidad': 4, 'tipo_dato_expuesto': 10,
            'organizacion': 60, 'brecha_seguridad': 800, 'usuario': 7887,
            'brecha_usuario_tipo_dato': 40000}[tabla]::BIGINT AS esperado
FROM stored_counts

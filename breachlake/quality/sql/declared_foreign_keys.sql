SELECT * FROM (VALUES
    ('tipo_dato_expuesto', 'id_categoria_sensibilidad', 'categoria_sensibilidad'),
    ('organizacion', 'id_sector_economico', 'sector_economico'),
    ('organizacion', 'id_pais_organizacion', 'pais'),
    ('brecha_seguridad', 'id_organizacion', 'organizacion'),
    ('brecha_seguridad', 'id_vector_ataque', 'vector_ataque'),
    ('brecha_seguridad', 'id_severidad_incidente', 'severidad_incidente'),
    ('usuario', 'id_pais_residencia_usuario', 'pais'),
    ('usuario', 'id_organizacion', 'organizacion'),
    ('brecha_usuario_tipo_dato', 'id_brecha_seguridad,id_organizacion', 'brecha_seguridad'),
    ('brecha_usuario_tipo_dato', 'id_usuario,id_organizacion', 'usuario'),
    ('brecha_usuario_tipo_dato', 'id_tipo_dato_expuesto', 'tipo_dato_expuesto')
) AS declared(tabla, columnas, referida)

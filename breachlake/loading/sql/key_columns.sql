-- The sheet columns that hold natural keys, and the table of each.
SELECT * FROM (VALUES
    ('sector_organizacion', 'sector_economico'),
    ('pais_organizacion', 'pais'),
    ('pais_residencia_usuario', 'pais'),
    ('vector_ataque', 'vector_ataque'),
    ('severidad_incidente', 'severidad_incidente'),
    ('categoria_sensibilidad_dato', 'categoria_sensibilidad'),
    ('tipo_dato_expuesto', 'tipo_dato_expuesto'),
    ('nombre_organizacion', 'organizacion'),
    ('codigo_brecha', 'brecha_seguridad'),
    ('codigo_usuario', 'usuario')
) AS pairs(columna, tabla)

-- The columns of each model table in order, with the declared width of those that hold text.
SELECT tabla, unnest(columnas) AS columna, unnest(anchos) AS ancho,
       generate_subscripts(columnas, 1) AS lugar
FROM (VALUES
    ('sector_economico', ['id_sector_economico', 'nombre_sector_economico'], [NULL, 50]),
    ('pais', ['id_pais', 'nombre_pais'], [NULL, 50]),
    ('vector_ataque', ['id_vector_ataque', 'nombre_vector_ataque'], [NULL, 50]),
    ('severidad_incidente',
     ['id_severidad_incidente', 'nombre_severidad_incidente', 'nivel_severidad_incidente'],
     [NULL, 20]),
    ('categoria_sensibilidad',
     ['id_categoria_sensibilidad', 'nombre_categoria_sensibilidad', 'nivel_categoria_sensibilidad'],
     [NULL, 20]),
    ('tipo_dato_expuesto',
     ['id_tipo_dato_expuesto', 'nombre_tipo_dato_expuesto', 'id_categoria_sensibilidad'],
     [NULL, 50]),
    ('organizacion',
     ['id_organizacion', 'nombre_organizacion', 'id_sector_economico', 'id_pais_organizacion',
      'tamano_empleado_organizacion'],
     [NULL, 100]),
    ('brecha_seguridad',
     ['id_brecha_seguridad', 'codigo_brecha', 'id_organizacion', 'id_vector_ataque',
      'id_severidad_incidente', 'fecha_ocurrencia_brecha', 'fecha_deteccion_brecha',
      'registros_afectados_total_brecha', 'costo_estimado_total_brecha'],
     [NULL, 10]),
    ('usuario',
     ['id_usuario', 'codigo_usuario', 'pseudonimo_usuario', 'email_hash_usuario',
      'id_pais_residencia_usuario', 'id_organizacion', 'fecha_registro_usuario'],
     [NULL, 10, 50, 32]),
    ('brecha_usuario_tipo_dato',
     ['id_brecha_seguridad', 'id_usuario', 'id_tipo_dato_expuesto', 'id_organizacion',
      'fecha_notificacion_usuario'],
     [])
) AS declared(tabla, columnas, anchos)

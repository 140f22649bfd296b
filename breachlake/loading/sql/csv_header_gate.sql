SELECT archivo,
       regexp_replace(regexp_replace(first(linea ORDER BY num_linea), '^\x{FEFF}', ''), '\r$', '')
           AS encontrado,
       encontrado IS NOT DISTINCT FROM concat_ws(',',
           'nombre_organizacion', 'sector_organizacion', 'pais_organizacion',
           'tamano_empleados_organizacion', 'codigo_brecha', 'fecha_ocurrencia', 'fecha_deteccion',
           'vector_ataque', 'severidad_incidente', 'registros_afectados_total',
           'costo_estimado_total', 'codigo_usuario', 'pseudonimo_usuario', 'email_hash_usuario',
           'pais_residencia_usuario', 'fecha_registro_usuario', 'tipo_dato_expuesto',
           'categoria_sensibilidad_dato', 'fecha_notificacion_usuario') AS aceptado,
       count(*) - 1 AS lineas_de_datos
FROM lote_csv GROUP BY archivo

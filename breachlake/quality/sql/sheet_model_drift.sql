-- uses: stored_sheet AS delivery, valid_rows
WITH kept AS (
    SELECT 'organizacion' AS entidad, nombre_organizacion AS llave, MAP {
        'sector_organizacion': nombre_sector_economico,
        'pais_organizacion': nombre_pais,
        'tamano_empleados_organizacion': tamano_empleado_organizacion::VARCHAR} AS valores
    FROM organizacion
    LEFT JOIN sector_economico USING (id_sector_economico)
    LEFT JOIN pais ON id_pais = id_pais_organizacion
    UNION ALL
    SELECT 'brecha_seguridad', codigo_brecha, MAP {
        'nombre_organizacion': nombre_organizacion,
        'fecha_ocurrencia': fecha_ocurrencia_brecha::VARCHAR,
        'fecha_deteccion': fecha_deteccion_brecha::VARCHAR,
        'vector_ataque': nombre_vector_ataque,
        'severidad_incidente': nombre_severidad_incidente,
        'registros_afectados_total': registros_afectados_total_brecha::VARCHAR,
        'costo_estimado_total': costo_estimado_total_brecha::VARCHAR}
    FROM brecha_seguridad
    LEFT JOIN organizacion USING (id_organizacion)
    LEFT JOIN vector_ataque USING (id_vector_ataque)
    LEFT JOIN severidad_incidente USING (id_severidad_incidente)
    UNION ALL
    SELECT 'usuario', codigo_usuario, MAP {
        'nombre_organizacion': nombre_organizacion,
        'pseudonimo_usuario': pseudonimo_usuario,
        'email_hash_usuario': email_hash_usuario,
        'pais_residencia_usuario': nombre_pais,
        'fecha_registro_usuario': fecha_registro_usuario::VARCHAR}
    FROM usuario
    LEFT JOIN organizacion USING (id_organizacion)
    LEFT JOIN pais ON id_pais = id_pais_residencia_usuario
), first_rows AS (
    SELECT entidad, llave, min(id_fila) AS id_fila
    FROM (SELECT id_fila, unnest(['organizacion', 'brecha_seguridad', 'usuario']) AS entidad,
                 unnest([nombre_organizacion, codigo_brecha, codigo_usuario]) AS llave
          FROM valid_rows)
    GROUP BY ALL
), delivered AS (
    UNPIVOT (SELECT id_fila, COLUMNS(* EXCLUDE id_fila)::VARCHAR FROM valid_rows)
    ON COLUMNS(* EXCLUDE id_fila) INTO NAME columna VALUE valor_nuevo
)
SELECT entidad, llave, columna, valor_guardado, valor_nuevo
FROM (SELECT entidad, llave, unnest(map_keys(valores)) AS columna,
             unnest(map_values(valores)) AS valor_guardado
      FROM kept)
JOIN first_rows USING (entidad, llave)
JOIN delivered USING (id_fila, columna)
WHERE valor_guardado IS DISTINCT FROM valor_nuevo

-- Per valid row and entity, the key and all attributes as one value.
-- uses: valid_rows
SELECT id_fila, lote, unnest([
    {entidad: 'tipo_dato_expuesto', llave: tipo_dato_expuesto,
     variante: [categoria_sensibilidad_dato]},
    {entidad: 'organizacion', llave: nombre_organizacion,
     variante: [sector_organizacion, pais_organizacion, tamano_empleados_organizacion::VARCHAR]},
    {entidad: 'brecha_seguridad', llave: codigo_brecha,
     variante: [nombre_organizacion, fecha_ocurrencia::VARCHAR, fecha_deteccion::VARCHAR,
                vector_ataque, severidad_incidente, registros_afectados_total::VARCHAR,
                costo_estimado_total::VARCHAR]},
    {entidad: 'usuario', llave: codigo_usuario,
     variante: [nombre_organizacion, pseudonimo_usuario, email_hash_usuario,
                pais_residencia_usuario, fecha_registro_usuario::VARCHAR]}
], max_depth := 2)
FROM valid_rows

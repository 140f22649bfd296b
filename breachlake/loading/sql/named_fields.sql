-- The 19 values of each split line under the names of the sheet columns.
SELECT archivo, num_linea,
       campos[1] AS nombre_organizacion, campos[2] AS sector_organizacion,
       campos[3] AS pais_organizacion, campos[4] AS tamano_empleados_organizacion,
       campos[5] AS codigo_brecha, campos[6] AS fecha_ocurrencia, campos[7] AS fecha_deteccion,
       campos[8] AS vector_ataque, campos[9] AS severidad_incidente,
       campos[10] AS registros_afectados_total, campos[11] AS costo_estimado_total,
       campos[12] AS codigo_usuario, campos[13] AS pseudonimo_usuario,
       campos[14] AS email_hash_usuario, campos[15] AS pais_residencia_usuario,
       campos[16] AS fecha_registro_usuario, campos[17] AS tipo_dato_expuesto,
       campos[18] AS categoria_sensibilidad_dato, campos[19] AS fecha_notificacion_usuario
FROM split_lines

-- Typed rows with the first column that lacks its form and the first that is out of range.
-- uses: typed_rows
SELECT *, sin_forma IS NULL AND fuera_de_rango IS NULL AS valida
FROM (
    SELECT *,
           list_position(['Baja', 'Media', 'Alta', 'Critica'], severidad_incidente)
               AS nivel_severidad,
           list_position(['Baja', 'Media', 'Alta', 'Critica'], categoria_sensibilidad_dato)
               AS nivel_sensibilidad,
           CASE WHEN nombre_organizacion IS NULL THEN 'nombre_organizacion'
                WHEN sector_organizacion IS NULL THEN 'sector_organizacion'
                WHEN pais_organizacion IS NULL THEN 'pais_organizacion'
                WHEN tamano_empleados_organizacion IS NULL THEN 'tamano_empleados_organizacion'
                WHEN codigo_brecha IS NULL THEN 'codigo_brecha'
                WHEN fecha_ocurrencia IS NULL THEN 'fecha_ocurrencia'
                WHEN fecha_deteccion IS NULL THEN 'fecha_deteccion'
                WHEN vector_ataque IS NULL THEN 'vector_ataque'
                WHEN severidad_incidente IS NULL THEN 'severidad_incidente'
                WHEN registros_afectados_total IS NULL THEN 'registros_afectados_total'
                WHEN costo_estimado_total IS NULL THEN 'costo_estimado_total'
                WHEN codigo_usuario IS NULL THEN 'codigo_usuario'
                WHEN pseudonimo_usuario IS NULL THEN 'pseudonimo_usuario'
                WHEN email_hash_usuario IS NULL THEN 'email_hash_usuario'
                WHEN pais_residencia_usuario IS NULL THEN 'pais_residencia_usuario'
                WHEN fecha_registro_usuario IS NULL THEN 'fecha_registro_usuario'
                WHEN tipo_dato_expuesto IS NULL THEN 'tipo_dato_expuesto'
                WHEN categoria_sensibilidad_dato IS NULL THEN 'categoria_sensibilidad_dato'
                WHEN fecha_notificacion_usuario IS NULL THEN 'fecha_notificacion_usuario'
           END AS sin_forma,
           CASE WHEN tamano_empleados_organizacion <= 0 THEN 'tamano_empleados_organizacion'
                WHEN fecha_deteccion < fecha_ocurrencia THEN 'fecha_deteccion'
                WHEN registros_afectados_total < 0 THEN 'registros_afectados_total'
                WHEN costo_estimado_total < 0 THEN 'costo_estimado_total'
           END AS fuera_de_rango
    FROM typed_rows
)

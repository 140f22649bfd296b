-- uses: exposure_detail_view
SELECT codigo_usuario,
       row_number() OVER (PARTITION BY codigo_usuario
                          ORDER BY fecha_notificacion_usuario NULLS LAST, codigo_brecha,
                                   nombre_tipo_dato_expuesto, nombre_organizacion)::INTEGER
           AS orden,
       codigo_brecha, nombre_tipo_dato_expuesto, nombre_categoria_sensibilidad, nombre_organizacion,
       fecha_notificacion_usuario
FROM exposure_detail_view SEMI JOIN sabana USING (codigo_usuario)

-- uses: exposure_detail_view
WITH asked AS (
    SELECT * FROM (VALUES ('US-002823'), ('US-999999'), (NULL)) AS codes(codigo_solicitado)
    UNION
    SELECT min(codigo_usuario) FROM usuario ANTI JOIN brecha_usuario_tipo_dato USING (id_usuario)
)
SELECT codigo_solicitado, NULL::VARCHAR AS mensaje, codigo_brecha, nombre_tipo_dato_expuesto,
       nombre_categoria_sensibilidad, nombre_organizacion, fecha_notificacion_usuario
FROM asked JOIN exposure_detail_view
  ON lower(strip_accents(codigo_usuario)) = lower(strip_accents(codigo_solicitado))
UNION ALL
SELECT codigo_solicitado,
       'No existe un usuario con código ' || coalesce(codigo_solicitado, '(vacío)'),
       NULL, NULL, NULL, NULL, NULL
FROM asked ANTI JOIN usuario
  ON lower(strip_accents(codigo_usuario)) = lower(strip_accents(codigo_solicitado))

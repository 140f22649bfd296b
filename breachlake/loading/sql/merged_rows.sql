-- The valid rows that become new exposures of the stored model.
-- uses: owned_rows
SELECT fila.*,
       brecha.codigo_brecha IS NULL AS brecha_nueva,
       persona.codigo_usuario IS NULL AS usuario_nuevo
FROM owned_rows AS fila
LEFT JOIN (FROM brecha_seguridad LEFT JOIN organizacion USING (id_organizacion)) AS brecha
       ON brecha.codigo_brecha = fila.codigo_brecha
LEFT JOIN (FROM usuario LEFT JOIN organizacion USING (id_organizacion)) AS persona
       ON persona.codigo_usuario = fila.codigo_usuario
LEFT JOIN tipo_dato_expuesto AS tipo ON tipo.nombre_tipo_dato_expuesto = fila.tipo_dato_expuesto
ANTI JOIN brecha_usuario_tipo_dato USING (id_brecha_seguridad, id_usuario, id_tipo_dato_expuesto)
WHERE fila.nombre_organizacion = if(brecha_nueva, de_brecha, brecha.nombre_organizacion)
  AND fila.nombre_organizacion = if(usuario_nuevo, de_usuario, persona.nombre_organizacion)
QUALIFY id_fila = min(id_fila) OVER (
    PARTITION BY fila.codigo_brecha, fila.codigo_usuario, fila.tipo_dato_expuesto)

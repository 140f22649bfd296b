SELECT codigo_brecha, codigo_usuario, brecha_seguridad.id_organizacion AS id_organizacion_brecha,
       usuario.id_organizacion AS id_organizacion_usuario, count(*) AS filas
FROM brecha_usuario_tipo_dato
JOIN brecha_seguridad USING (id_brecha_seguridad)
JOIN usuario USING (id_usuario)
WHERE id_organizacion_brecha <> id_organizacion_usuario
GROUP BY ALL

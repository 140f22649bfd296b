SELECT id_usuario, codigo_usuario, id_organizacion
FROM usuario ANTI JOIN brecha_usuario_tipo_dato USING (id_usuario)

SELECT DISTINCT id_brecha_seguridad, id_usuario FROM brecha_usuario_tipo_dato

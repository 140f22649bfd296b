-- Valid rows with the id that each of their names gets in an empty model.
-- uses: valid_rows, country_ids
SELECT valid_rows.*,
       sede.id AS id_pais_organizacion,
       residencia.id AS id_pais_residencia_usuario,
       dense_rank() OVER (ORDER BY sector_organizacion) AS id_sector_economico,
       dense_rank() OVER (ORDER BY vector_ataque) AS id_vector_ataque,
       dense_rank() OVER (ORDER BY nivel_severidad) AS id_severidad_incidente,
       dense_rank() OVER (ORDER BY nivel_sensibilidad) AS id_categoria_sensibilidad,
       dense_rank() OVER (ORDER BY tipo_dato_expuesto) AS id_tipo_dato_expuesto,
       dense_rank() OVER (ORDER BY nombre_organizacion) AS id_organizacion,
       dense_rank() OVER (ORDER BY codigo_brecha) AS id_brecha_seguridad,
       dense_rank() OVER (ORDER BY codigo_usuario) AS id_usuario
FROM valid_rows
JOIN country_ids AS sede ON sede.nombre = pais_organizacion
JOIN country_ids AS residencia ON residencia.nombre = pais_residencia_usuario

-- The data types whose category is known, with its name and level.
SELECT * FROM tipo_dato_expuesto JOIN categoria_sensibilidad USING (id_categoria_sensibilidad)

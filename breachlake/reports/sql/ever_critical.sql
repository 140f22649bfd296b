-- The report's rows for every date at once.
-- uses: breach_indicators
SELECT nombre_organizacion, codigo_brecha, fecha_deteccion_brecha, nombre_vector_ataque,
       usuarios_afectados::BIGINT AS usuarios_afectados
FROM breach_indicators
NATURAL JOIN brecha_seguridad
NATURAL JOIN organizacion
NATURAL JOIN vector_ataque
NATURAL JOIN severidad_incidente
WHERE expuso_dato_critico AND nivel_severidad_incidente >= 3

WITH requested AS (SELECT id_usuario FROM usuario SEMI JOIN sabana USING (codigo_usuario)),
marked AS (
    SELECT id_organizacion, true AS is_user, id_usuario IN (FROM requested) AS erased FROM usuario
    UNION ALL
    SELECT id_organizacion, false, id_usuario IN (FROM requested) FROM brecha_usuario_tipo_dato
)
SELECT id_organizacion,
       count(*) FILTER (is_user AND erased) AS usuarios_borrados,
       count(*) FILTER (NOT is_user AND erased) AS exposiciones_borradas,
       count(*) FILTER (is_user AND NOT erased) AS usuarios_restantes,
       count(*) FILTER (NOT is_user AND NOT erased) AS exposiciones_restantes
FROM marked
GROUP BY id_organizacion

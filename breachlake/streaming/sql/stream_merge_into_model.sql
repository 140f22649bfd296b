-- uses: stored_sheet AS delivery, merged_rows
SELECT nombre AS nombre_organizacion,
       nombre NOT IN (SELECT nombre_organizacion FROM organizacion) AS nueva,
       (SELECT count(DISTINCT codigo_brecha)
        FROM owned_rows ANTI JOIN brecha_seguridad USING (codigo_brecha)
        WHERE de_brecha = nombre) AS brechas,
       (SELECT count(DISTINCT codigo_usuario)
        FROM owned_rows ANTI JOIN usuario USING (codigo_usuario)
        WHERE de_usuario = nombre) AS usuarios,
       (SELECT count(*) FROM merged_rows WHERE merged_rows.nombre_organizacion = nombre)
           AS exposiciones
FROM (SELECT nombre_organizacion AS nombre FROM organizacion
      UNION SELECT nombre_organizacion FROM valid_rows)

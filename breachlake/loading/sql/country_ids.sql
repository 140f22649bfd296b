-- uses: valid_rows
SELECT row_number() OVER (ORDER BY nombre) AS id, nombre
FROM (SELECT DISTINCT unnest([pais_organizacion, pais_residencia_usuario]) AS nombre
      FROM valid_rows)

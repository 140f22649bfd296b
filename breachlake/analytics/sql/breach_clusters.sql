-- uses: shared_victims
WITH RECURSIVE reached(codigo_brecha, otra) AS (
    SELECT codigo_brecha, codigo_brecha FROM brecha_seguridad
    UNION
    SELECT codigo_brecha, codigo_b FROM reached JOIN shared_victims ON codigo_a = otra
)
SELECT reached.codigo_brecha, min(otra) AS grupo, count(*) AS brechas,
       count(DISTINCT id_organizacion) AS organizaciones
FROM reached JOIN brecha_seguridad ON brecha_seguridad.codigo_brecha = otra
GROUP BY ALL

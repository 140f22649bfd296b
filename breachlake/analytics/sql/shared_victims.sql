-- Every ordered pair of known breaches with common users; a breach is also paired with itself.
-- uses: victims
WITH members AS (
    SELECT codigo_brecha, id_usuario, count(*) OVER (PARTITION BY codigo_brecha) AS usuarios
    FROM victims NATURAL JOIN brecha_seguridad
)
SELECT a.codigo_brecha AS codigo_a, b.codigo_brecha AS codigo_b, count(*) AS comunes,
       count(*) / (max(a.usuarios + b.usuarios) - count(*)) AS similitud
FROM members AS a JOIN members AS b USING (id_usuario)
GROUP BY ALL

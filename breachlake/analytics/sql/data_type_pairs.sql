WITH leaks AS (
    SELECT *, count(*) OVER (PARTITION BY tipo) AS casos_del_tipo
    FROM (SELECT DISTINCT id_brecha_seguridad, id_usuario, nombre_tipo_dato_expuesto AS tipo
          FROM brecha_usuario_tipo_dato NATURAL JOIN tipo_dato_expuesto)
)
SELECT a.tipo AS tipo_a, b.tipo AS tipo_b, count(*) AS casos,
       count(DISTINCT id_brecha_seguridad) AS brechas,
       count(*) / (max(a.casos_del_tipo + b.casos_del_tipo) - count(*)) AS jaccard
FROM leaks AS a JOIN leaks AS b USING (id_brecha_seguridad, id_usuario)
WHERE a.tipo < b.tipo
GROUP BY ALL

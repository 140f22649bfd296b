WITH days AS (
    SELECT id_brecha_seguridad, fecha_notificacion_usuario AS dia, count(*) AS filas
    FROM brecha_usuario_tipo_dato WHERE dia IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, dia - lag(dia) OVER (PARTITION BY id_brecha_seguridad ORDER BY dia) AS salto FROM days
), waves AS (
    SELECT *,
           count(*) FILTER (salto > 7) OVER (PARTITION BY id_brecha_seguridad ORDER BY dia) AS ola
    FROM gaps
)
SELECT id_brecha_seguridad, min(dia) AS inicio, max(dia) AS fin, sum(filas)::BIGINT AS filas
FROM waves GROUP BY id_brecha_seguridad, ola

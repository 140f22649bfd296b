WITH leaks AS (
    SELECT codigo_brecha, id_usuario, id_tipo_dato_expuesto AS tipo, fecha_deteccion_brecha AS dia
    FROM brecha_usuario_tipo_dato JOIN brecha_seguridad USING (id_brecha_seguridad)
), flagged AS (
    SELECT *,
           EXISTS (FROM leaks WHERE id_usuario = esta.id_usuario AND dia < esta.dia) AS ya_afectado,
           EXISTS (FROM leaks WHERE id_usuario = esta.id_usuario AND dia < esta.dia
                                AND tipo = esta.tipo) AS ya_expuesto
    FROM leaks AS esta
)
SELECT codigo_brecha, count(DISTINCT id_usuario) AS usuarios_afectados,
       count(DISTINCT id_usuario) FILTER (ya_afectado) AS reincidentes,
       count(DISTINCT id_usuario) FILTER (NOT ya_expuesto) AS con_dato_nuevo
FROM flagged GROUP BY ALL

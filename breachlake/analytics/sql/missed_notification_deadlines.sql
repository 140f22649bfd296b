WITH per_type AS (
    SELECT codigo_brecha, fecha_deteccion_brecha + 60 AS fecha_limite, id_usuario,
           id_tipo_dato_expuesto,
           count(*) FILTER (fecha_notificacion_usuario <= fecha_deteccion_brecha + 60) > 0
               AS timely,
           count(*) FILTER (fecha_notificacion_usuario <= '2026-10-02') > 0 AS told
    FROM brecha_usuario_tipo_dato JOIN brecha_seguridad USING (id_brecha_seguridad)
    GROUP BY ALL
), per_user AS (
    SELECT codigo_brecha, fecha_limite, id_usuario, bool_and(timely) AS timely,
           bool_and(told) AS told
    FROM per_type WHERE fecha_limite < '2026-10-02'
    GROUP BY ALL
)
SELECT codigo_brecha, fecha_limite, count(*) FILTER (timely) AS a_tiempo,
       count(*) FILTER (told AND NOT timely) AS tarde, count(*) FILTER (NOT told) AS pendientes
FROM per_user
GROUP BY ALL HAVING a_tiempo < count(*)

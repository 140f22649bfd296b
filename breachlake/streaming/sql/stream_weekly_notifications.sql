-- uses: sensitivities
SELECT date_trunc('week', fecha_notificacion_usuario)::DATE AS semana, nivel_categoria_sensibilidad,
       count(*) AS filas,
       count(DISTINCT (id_brecha_seguridad, id_usuario, id_tipo_dato_expuesto,
                       fecha_notificacion_usuario)) AS notificaciones
FROM brecha_usuario_tipo_dato NATURAL JOIN sensitivities
WHERE semana IS NOT NULL
GROUP BY ALL

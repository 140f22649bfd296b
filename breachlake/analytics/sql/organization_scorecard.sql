-- uses: victims
SELECT nombre_organizacion, count(id_brecha_seguridad) AS brechas,
       count(*) FILTER (nivel_severidad_incidente >= 3) AS brechas_graves,
       sum(costo_estimado_total_brecha)::DECIMAL(25, 2) AS costo_total,
       avg(date_diff('day', fecha_ocurrencia_brecha, fecha_deteccion_brecha)) AS dias_medios,
       (SELECT count(*) FROM usuario WHERE id_organizacion = empresa.id_organizacion) AS usuarios,
       (SELECT count(DISTINCT id_usuario) FROM victims NATURAL JOIN brecha_seguridad
        WHERE id_organizacion = empresa.id_organizacion) AS usuarios_afectados
FROM organizacion AS empresa
LEFT JOIN brecha_seguridad USING (id_organizacion)
LEFT JOIN severidad_incidente USING (id_severidad_incidente)
GROUP BY empresa.id_organizacion, nombre_organizacion

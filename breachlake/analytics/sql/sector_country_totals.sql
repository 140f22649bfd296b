-- uses: breach_detail_view
SELECT CASE WHEN nombre_sector_economico IS NULL THEN if(pais_organizacion IS NULL, 'total', 'pais')
            ELSE if(pais_organizacion IS NULL, 'sector', 'sector_pais') END AS nivel,
       nombre_sector_economico, pais_organizacion, count(*) AS brechas,
       sum(registros_afectados_total_brecha)::BIGINT AS registros,
       sum(costo_estimado_total_brecha)::DECIMAL(25, 2) AS costo,
       len(list_distinct(flatten(list(usuarios)))) AS usuarios_afectados
FROM breach_detail_view
LEFT JOIN (SELECT id_brecha_seguridad, list(id_usuario) AS usuarios
           FROM brecha_usuario_tipo_dato GROUP BY ALL) USING (id_brecha_seguridad)
GROUP BY CUBE (nombre_sector_economico, pais_organizacion)
HAVING count(*) > 0

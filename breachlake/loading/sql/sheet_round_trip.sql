-- A row comes back unchanged if it has the loaded row's date and each entity's first variant.
-- uses: stored_sheet AS delivery, entity_variants, loaded_rows
WITH agreement AS (
    SELECT id_fila, bool_and(coincide) AS como_la_primera
    FROM (SELECT id_fila,
                 variante = first(variante) OVER (PARTITION BY entidad, llave ORDER BY id_fila)
                     AS coincide
          FROM entity_variants)
    GROUP BY id_fila
), compared AS (
    SELECT fila.lote, fila.valida, cargada.id_fila IS NOT NULL AS vuelve,
           como_la_primera AND fila.fecha_notificacion_usuario = cargada.fecha_notificacion_usuario
               AS igual
    FROM judged_rows AS fila
    LEFT JOIN agreement USING (id_fila)
    LEFT JOIN loaded_rows AS cargada USING (codigo_brecha, codigo_usuario, tipo_dato_expuesto)
)
SELECT lote, count(*) AS filas,
       count(*) FILTER (NOT valida) AS invalidas,
       count(*) FILTER (valida AND NOT vuelve) AS perdidas,
       count(*) FILTER (valida AND vuelve AND igual) AS iguales,
       count(*) FILTER (valida AND vuelve AND NOT igual) AS cambiadas
FROM compared GROUP BY lote

-- uses: stored_sheet AS delivery, entity_variants
WITH sound AS (
    FROM valid_rows
    WHERE id_fila IN (SELECT id_fila FROM delivery
                      WHERE email_hash_usuario = lower(email_hash_usuario))
), described AS (
    SELECT lote, entidad, llave, variante FROM entity_variants SEMI JOIN sound USING (id_fila)
    UNION ALL SELECT lote, 'pseudonimo', pseudonimo_usuario, [codigo_usuario] FROM sound
    UNION ALL SELECT lote, 'hash', email_hash_usuario, [codigo_usuario] FROM sound
), conflicts AS (
    SELECT lote FROM described GROUP BY lote, entidad, llave HAVING count(DISTINCT variante) > 1
), repeats AS (
    SELECT lote FROM sound
    GROUP BY lote, codigo_brecha, codigo_usuario, tipo_dato_expuesto HAVING count(*) > 1
), faults AS (
    SELECT lote, filas,
           filas - (SELECT count(*) FROM sound WHERE lote = intento.lote) AS filas_invalidas,
           (SELECT count(*) FROM conflicts WHERE lote = intento.lote) AS llaves_en_conflicto,
           (SELECT count(*) FROM repeats WHERE lote = intento.lote) AS exposiciones_repetidas
    FROM (SELECT lote, count(*) AS filas FROM delivery GROUP BY lote) AS intento
), attempts AS (
    SELECT *, filas_invalidas + llaves_en_conflicto + exposiciones_repetidas = 0 AS cargado,
           max(if(cargado, lote, NULL)) OVER (ORDER BY lote) AS vigente
    FROM faults
)
SELECT attempts.* EXCLUDE vigente,
       count(DISTINCT nombre_organizacion) AS organizaciones,
       count(DISTINCT codigo_brecha) AS brechas,
       count(DISTINCT codigo_usuario) AS usuarios,
       count(id_fila) AS exposiciones,
       count(*) FILTER (fecha_notificacion_usuario < fecha_deteccion)
           AS notificaciones_antes_de_deteccion
FROM attempts LEFT JOIN sound ON sound.lote = vigente
GROUP BY ALL

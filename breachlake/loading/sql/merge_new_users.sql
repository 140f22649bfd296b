-- uses: stored_sheet AS delivery, named_keys
WITH stored_ids AS (
    SELECT 'usuario' AS tabla, codigo_usuario AS llave, id_usuario AS id FROM usuario
    UNION ALL SELECT 'organizacion', nombre_organizacion, id_organizacion FROM organizacion
    UNION ALL SELECT 'pais', nombre_pais, id_pais FROM pais
), new_ids AS (
    SELECT tabla, llave,
           coalesce(mayor, 0) + row_number() OVER (PARTITION BY tabla ORDER BY llave) AS id
    FROM named_keys
    ANTI JOIN stored_ids USING (tabla, llave)
    LEFT JOIN (SELECT tabla, max(id) AS mayor FROM stored_ids GROUP BY tabla) USING (tabla)
), ids AS (
    FROM stored_ids UNION ALL FROM new_ids
)
SELECT persona.id AS id_usuario, codigo_usuario, pseudonimo_usuario, email_hash_usuario,
       residencia.id AS id_pais_residencia_usuario, empresa.id AS id_organizacion,
       fecha_registro_usuario
FROM valid_rows
JOIN new_ids AS persona ON persona.tabla = 'usuario' AND persona.llave = codigo_usuario
JOIN ids AS residencia ON residencia.tabla = 'pais' AND residencia.llave = pais_residencia_usuario
JOIN ids AS empresa ON empresa.tabla = 'organizacion' AND empresa.llave = nombre_organizacion
QUALIFY id_fila = min(id_fila) OVER (PARTITION BY codigo_usuario)

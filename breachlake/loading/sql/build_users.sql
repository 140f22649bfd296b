-- uses: stored_sheet AS delivery, numbered_rows
SELECT id_usuario, codigo_usuario, pseudonimo_usuario, email_hash_usuario,
       id_pais_residencia_usuario, id_organizacion, fecha_registro_usuario
FROM numbered_rows
QUALIFY id_fila = min(id_fila) OVER (PARTITION BY codigo_usuario)

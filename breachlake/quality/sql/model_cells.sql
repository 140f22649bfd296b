-- Every value of the model as text, with its table, column and a number for its row.
WITH stacked AS (
    SELECT 'sector_economico' AS tabla, COLUMNS(*)::VARCHAR FROM sector_economico
    UNION ALL BY NAME SELECT 'pais' AS tabla, COLUMNS(*)::VARCHAR FROM pais
    UNION ALL BY NAME SELECT 'vector_ataque' AS tabla, COLUMNS(*)::VARCHAR FROM vector_ataque
    UNION ALL BY NAME
    SELECT 'severidad_incidente' AS tabla, COLUMNS(*)::VARCHAR FROM severidad_incidente
    UNION ALL BY NAME
    SELECT 'categoria_sensibilidad' AS tabla, COLUMNS(*)::VARCHAR FROM categoria_sensibilidad
    UNION ALL BY NAME
    SELECT 'tipo_dato_expuesto' AS tabla, COLUMNS(*)::VARCHAR FROM tipo_dato_expuesto
    UNION ALL BY NAME SELECT 'organizacion' AS tabla, COLUMNS(*)::VARCHAR FROM organizacion
    UNION ALL BY NAME SELECT 'brecha_seguridad' AS tabla, COLUMNS(*)::VARCHAR FROM brecha_seguridad
    UNION ALL BY NAME SELECT 'usuario' AS tabla, COLUMNS(*)::VARCHAR FROM usuario
    UNION ALL BY NAME
    SELECT 'brecha_usuario_tipo_dato' AS tabla, COLUMNS(*)::VARCHAR FROM brecha_usuario_tipo_dato
)
UNPIVOT (SELECT row_number() OVER () AS fila, * FROM stacked)
ON COLUMNS(* EXCLUDE (fila, tabla)) INTO NAME columna VALUE valor

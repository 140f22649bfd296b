-- Each row of a delivery with its typed values, null where the text lacks the column's form.
SELECT id_fila, lote,
       if(length(nombre_organizacion) BETWEEN 1 AND 100, nombre_organizacion, NULL)
           AS nombre_organizacion,
       if(length(COLUMNS('^(sector|pais|vector|pseudonimo|tipo)_.*')) BETWEEN 1 AND 50,
          COLUMNS('^(sector|pais|vector|pseudonimo|tipo)_.*'), NULL) AS "\0",
       if(length(COLUMNS('^codigo_.*')) BETWEEN 1 AND 10, COLUMNS('^codigo_.*'), NULL) AS "\0",
       try_cast(regexp_extract(COLUMNS('^(tamano|registros)_.*'), '^[ \r]*([+-]?\d+)[ \r]*$', 1)
                AS INTEGER) AS "\0",
       -- The third decimal alone decides how an amount is rounded.
       try_cast(round(try_cast(
           regexp_extract(costo_estimado_total, '^[ \r]*([+-]?\d+(\.\d{1,3})?)\d*[ \r]*$', 1)
           AS DECIMAL(20, 3)), 2) AS DECIMAL(15, 2)) AS costo_estimado_total,
       try_cast(regexp_replace(
           regexp_extract(COLUMNS('^fecha_.*'), '^[ \r]*(\d{4}-\d\d-\d\d)[ \r]*$', 1),
           '^0000.*', '') AS DATE) AS "\0",
       MAP {'Baja': 'Baja', 'Media': 'Media', 'Alta': 'Alta',
            'Critica': 'Critica', 'Crítica': 'Critica'}[COLUMNS('^(severidad|categoria)_.*')]
           AS "\0",
       if(regexp_full_match(email_hash_usuario, '[0-9a-fA-F]{32}'), lower(email_hash_usuario), NULL)
           AS email_hash_usuario
FROM delivery

-- uses: stored_sheet AS delivery, named_keys
SELECT tabla AS catalogo, row_number() OVER (PARTITION BY tabla ORDER BY llave) AS id,
       llave AS nombre
FROM named_keys
WHERE tabla IN ('sector_economico', 'pais', 'vector_ataque')

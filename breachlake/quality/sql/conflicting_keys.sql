-- uses: stored_sheet AS delivery, entity_variants
SELECT entidad, llave, count(DISTINCT variante) AS variantes, count(*) AS filas,
       min(id_fila) AS primera_fila, count(*) FILTER (variante <> primera) AS filas_distintas
FROM (SELECT *, first(variante) OVER (PARTITION BY entidad, llave ORDER BY id_fila) AS primera
      FROM entity_variants)
GROUP BY ALL HAVING variantes > 1

-- uses: sheet_by_batch AS delivery, stored_counts, added_rows
SELECT lote, tabla, count(added_rows.lote) AS agregadas,
       (registros + sum(count(added_rows.lote)) OVER (PARTITION BY tabla ORDER BY lote))::BIGINT
           AS despues
FROM (SELECT *, unnest((SELECT list(DISTINCT lote) FROM delivery)) AS lote FROM stored_counts)
LEFT JOIN added_rows USING (tabla, lote)
GROUP BY lote, tabla, registros

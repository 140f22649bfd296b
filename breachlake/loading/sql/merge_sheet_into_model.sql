-- uses: stored_sheet AS delivery, stored_counts, added_rows
SELECT tabla, registros AS antes, count(lote) AS agregadas, registros + count(lote) AS despues
FROM stored_counts LEFT JOIN added_rows USING (tabla)
GROUP BY tabla, registros

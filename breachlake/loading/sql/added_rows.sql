-- One row per row that a merge adds to the stored model, with the batch that brings it.
-- uses: named_keys, stored_rows, merged_rows
SELECT tabla, lote FROM named_keys ANTI JOIN stored_rows USING (tabla, llave)
UNION ALL
SELECT 'brecha_usuario_tipo_dato', lote FROM merged_rows

SELECT * FROM sabana
UNPIVOT INCLUDE NULLS (valor FOR columna IN (COLUMNS(* EXCLUDE (id_fila, lote))))

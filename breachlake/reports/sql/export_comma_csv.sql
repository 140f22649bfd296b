-- uses: breach_detail_view
SELECT codigo_brecha,
       array_to_string(
           [if(regexp_matches(valor, '^$|[,"\r\n]'), '"' || replace(valor, '"', '""') || '"',
               coalesce(valor, '')) FOR valor IN valores], ',') AS linea
FROM (SELECT codigo_brecha, [*COLUMNS(*)] AS valores
      FROM (SELECT COLUMNS(*)::VARCHAR FROM breach_detail_view))

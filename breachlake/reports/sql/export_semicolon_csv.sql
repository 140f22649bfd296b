-- The last two of the nine values are the dates.
-- uses: exposure_detail_view
SELECT array_to_string(
           [coalesce(if(lugar > 7 OR regexp_matches(valor, '^$|[;"\r\n]'),
                        '"' || replace(valor, '"', '""') || '"', valor), '')
            FOR valor, lugar IN valores], ';') AS linea
FROM (SELECT [*COLUMNS(*)] AS valores FROM (SELECT COLUMNS(*)::VARCHAR FROM exposure_detail_view))

-- uses: data_lines, csv_header_gate
SELECT archivo, num_linea,
       [if(campo LIKE '"%', replace(campo[2:-2], '""', '"'), nullif(campo, ''))
        FOR campo IN regexp_extract_all(texto, '("([^"]|"")*"|[^",]*),', 1)] AS campos
FROM data_lines JOIN csv_header_gate USING (archivo)
WHERE aceptado AND regexp_full_match(texto, '(("([^"]|"")*"|[^",]*),){19}')

-- uses: data_lines
SELECT archivo, num_linea,
       [if(campo LIKE '"%', regexp_replace(campo[2:-2], '\\(.)|"(")', '\1\2', 'gs'), campo)
        FOR campo IN regexp_extract_all(texto, '("([^"\\]|\\.|"")*"|[^",]*),', 1)] AS campos
FROM data_lines
WHERE regexp_full_match(texto, '(("([^"\\]|\\.|"")*"|[^",]*),){19}')

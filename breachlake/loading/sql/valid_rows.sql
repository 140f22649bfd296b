-- uses: judged_rows
SELECT * FROM judged_rows WHERE valida

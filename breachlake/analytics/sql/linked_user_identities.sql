WITH RECURSIVE traits AS (
    SELECT codigo_usuario, 'p' || pseudonimo_usuario AS rasgo FROM usuario
    WHERE pseudonimo_usuario <> ''
    UNION ALL
    SELECT codigo_usuario, 'h' || lower(email_hash_usuario) FROM usuario
    WHERE regexp_full_match(email_hash_usuario, '[0-9a-fA-F]{32}')
      AND email_hash_usuario <> repeat('0', 32)
), links AS (
    SELECT DISTINCT a.codigo_usuario AS desde, b.codigo_usuario AS hasta
    FROM traits AS a JOIN traits AS b USING (rasgo)
    WHERE desde <> hasta
), reached(codigo_usuario, otro) AS (
    SELECT codigo_usuario, codigo_usuario FROM usuario
    UNION
    SELECT codigo_usuario, hasta FROM reached JOIN links ON desde = otro
)
SELECT codigo_usuario, min(otro) AS codigo_principal, count(*) AS tamano_grupo
FROM reached GROUP BY ALL

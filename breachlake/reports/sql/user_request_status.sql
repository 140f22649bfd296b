SELECT DISTINCT codigo_usuario, id_usuario IS NOT NULL AS existe,
       if(existe, NULL, 'No existe un usuario con código ' || coalesce(codigo_usuario, '(vacío)'))
           AS mensaje
FROM (SELECT codigo_usuario FROM sabana UNION SELECT 'US-999999')
LEFT JOIN usuario USING (codigo_usuario)

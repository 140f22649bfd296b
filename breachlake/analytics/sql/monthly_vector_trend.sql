WITH months AS (
    SELECT nombre_vector_ataque, date_trunc('month', fecha_deteccion_brecha)::DATE AS mes,
           count(*) AS brechas,
           median(date_diff('day', fecha_ocurrencia_brecha, fecha_deteccion_brecha)) AS mediana_dias
    FROM brecha_seguridad NATURAL JOIN vector_ataque
    GROUP BY ALL
)
SELECT actual.*,
       sum(if(previo.mes = actual.mes - INTERVAL 1 MONTH, previo.brechas, 0))::BIGINT
           AS brechas_mes_anterior,
       sum(previo.brechas)::BIGINT AS brechas_12_meses
FROM months AS actual JOIN months AS previo USING (nombre_vector_ataque)
WHERE date_diff('month', previo.mes, actual.mes) BETWEEN 0 AND 11
GROUP BY ALL

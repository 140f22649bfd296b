-- uses: ever_critical, victims
SELECT fecha_referencia, count(DISTINCT codigo_brecha) AS brechas,
       count(DISTINCT id_usuario) AS usuarios_distintos,
       first(codigo_brecha ORDER BY usuarios_afectados DESC, codigo_brecha) AS brecha_mayor,
       max(usuarios_afectados) AS usuarios_brecha_mayor
FROM (SELECT last_day(mes) AS fecha_referencia
      FROM generate_series(DATE '2022-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) AS meses(mes))
LEFT JOIN (FROM ever_critical NATURAL JOIN brecha_seguridad NATURAL JOIN victims)
       ON fecha_deteccion_brecha BETWEEN fecha_referencia - INTERVAL 1 YEAR AND fecha_referencia
GROUP BY fecha_referencia

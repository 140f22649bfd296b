-- uses: early_notifications, organization_mismatches
-- uses: breaches_without_exposure, users_without_exposure
SELECT *, greatest(*COLUMNS(*)) = 0 AS pasa
FROM (
    SELECT (SELECT count(*) FROM early_notifications) AS notificaciones_antes_de_deteccion,
           (SELECT coalesce(sum(filas), 0)::BIGINT FROM organization_mismatches)
               AS filas_con_organizacion_distinta,
           (SELECT count(*) FROM breaches_without_exposure) AS brechas_sin_exposicion,
           (SELECT count(*) FROM users_without_exposure) AS usuarios_sin_exposicion
)

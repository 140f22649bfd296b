WITH judged AS (
    SELECT *,
           CASE WHEN fecha_notificacion_usuario IS NULL THEN 'sin_fecha'
                WHEN [id_brecha_seguridad, id_organizacion] NOT IN
                     (SELECT [id_brecha_seguridad, id_organizacion] FROM brecha_seguridad)
                     THEN 'brecha_ajena'
                WHEN [id_usuario, id_organizacion] NOT IN
                     (SELECT [id_usuario, id_organizacion] FROM usuario) THEN 'usuario_ajeno'
                WHEN id_tipo_dato_expuesto NOT IN
                     (SELECT id_tipo_dato_expuesto FROM tipo_dato_expuesto) THEN 'tipo_desconocido'
                ELSE 'repetida' END AS estado
    FROM brecha_usuario_tipo_dato
)
SELECT * FROM judged
QUALIFY estado <> 'repetida' OR 1 < row_number() OVER (
    PARTITION BY id_brecha_seguridad, id_usuario, id_tipo_dato_expuesto, estado
    ORDER BY fecha_notificacion_usuario)

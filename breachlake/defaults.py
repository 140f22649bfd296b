"""Default values for job parameters."""

NOTIFICATION_DEADLINE_DAYS = 60

# Expected row counts for the initial load; none were specified for the other tables.
EXPECTED_ROWS = {
    "severidad_incidente": 4,
    "categoria_sensibilidad": 4,
    "tipo_dato_expuesto": 10,
    "organizacion": 60,
    "brecha_seguridad": 800,
    "usuario": 7887,
    "brecha_usuario_tipo_dato": 40000,
}

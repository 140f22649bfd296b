"""Schema and validation rules for the denormalized source sheet.

The sheet has 19 string columns and one row per breach, user and data type.
"""

from pyspark.sql import DataFrame

from breachlake.functions.expressions import column_map
from breachlake.functions.forms import DATE, HASH, INTEGER, LABEL, MONEY, text

# Source columns in file order, each mapped to its required format.
COLUMN_FORMATS = {
    "nombre_organizacion": text(100),
    "sector_organizacion": text(50),
    "pais_organizacion": text(50),
    "tamano_empleados_organizacion": INTEGER,
    "codigo_brecha": text(10),
    "fecha_ocurrencia": DATE,
    "fecha_deteccion": DATE,
    "vector_ataque": text(50),
    "severidad_incidente": LABEL,
    "registros_afectados_total": INTEGER,
    "costo_estimado_total": MONEY,
    "codigo_usuario": text(10),
    "pseudonimo_usuario": text(50),
    "email_hash_usuario": HASH,
    "pais_residencia_usuario": text(50),
    "fecha_registro_usuario": DATE,
    "tipo_dato_expuesto": text(50),
    "categoria_sensibilidad_dato": LABEL,
    "fecha_notificacion_usuario": DATE,
}
COLUMNS = list(COLUMN_FORMATS)
LABEL_COLUMNS = [column for column, fmt in COLUMN_FORMATS.items() if fmt is LABEL]
HEADER = ",".join(COLUMNS)
EXPOSURE_KEY = ["codigo_brecha", "codigo_usuario", "tipo_dato_expuesto"]

# A stored sheet adds a unique ingestion sequence number, which determines which row is "first",
# and the batch number.
SCHEMA = "id_fila bigint, lote int, " + ", ".join(
    f"{column} string" for column in COLUMNS
)
TYPED_SCHEMA = ", ".join(
    f"{column} {fmt.sql_type}" for column, fmt in COLUMN_FORMATS.items()
)

# Range checks on the typed values, keyed by the column reported on failure.
RANGE_RULES = {
    "tamano_empleados_organizacion": "{tamano_empleados_organizacion} > 0",
    "fecha_deteccion": "{fecha_deteccion} >= {fecha_ocurrencia}",
    "registros_afectados_total": "{registros_afectados_total} >= 0",
    "costo_estimado_total": "{costo_estimado_total} >= 0",
}

CONVERSION_EXPRS = {
    column: fmt.convert(column) for column, fmt in COLUMN_FORMATS.items()
}

# (reason, column, condition) in priority order; the first failing rule is reported.
_VALIDATION_RULES = [
    *(
        ("sin_forma", column, fmt.accepts(column))
        for column, fmt in COLUMN_FORMATS.items()
    ),
    *(
        ("fuera_de_rango", column, rule.format(**CONVERSION_EXPRS))
        for column, rule in RANGE_RULES.items()
    ),
]

_FIRST_ERROR_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN ({condition}) IS NOT TRUE "
        f"THEN named_struct('motivo', '{reason}', 'columna', '{column}')"
        for reason, column, condition in _VALIDATION_RULES
    )
)

# SQL predicates on a raw sheet row; neither ever evaluates to null.
IS_VALID = f"(({_FIRST_ERROR_SQL}) IS NULL)"
HAS_UNKNOWN_LABEL = "({})".format(
    " OR ".join(f"{LABEL.accepts(column)} IS FALSE" for column in LABEL_COLUMNS)
)


def with_validation_error(sheet_df: DataFrame) -> DataFrame:
    """Add the reason (``motivo``) and column (``columna``) of each row's first error, or nulls."""
    return (
        sheet_df.selectExpr("*", f"{_FIRST_ERROR_SQL} AS fault")
        .select("*", "fault.*")
        .drop("fault")
    )


def cast_columns(valid_df: DataFrame) -> DataFrame:
    """Cast the string columns of already validated rows to their target types."""
    return valid_df.withColumns(
        column_map(
            **{
                column: expr
                for column, expr in CONVERSION_EXPRS.items()
                if expr != column
            }
        )
    )


def parse_valid_rows(sheet_df: DataFrame) -> DataFrame:
    """Filter a raw sheet to valid rows and cast their values; other columns pass through."""
    return cast_columns(sheet_df.filter(IS_VALID))

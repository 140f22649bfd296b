"""The ten model tables: columns, declared constraints and the sheet columns that fill them.

Parquet enforces no constraint, so the declarations are data. Loading, auditing and rebuilding the
sheet are all derived from them, and no schema is ever inferred from files.
"""

from dataclasses import dataclass, replace

# Severity and sensitivity share one scale.
LEVELS = {"Baja": 1, "Media": 2, "Alta": 3, "Critica": 4}
HIGH_LEVEL = LEVELS["Alta"]
CRITICAL_LEVEL = LEVELS["Critica"]


@dataclass(frozen=True)
class Field:
    """A column. ``source`` is the sheet column with its value or, for an id, its parent's name."""

    name: str
    type: str = "bigint"
    width: int | None = None
    source: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Columns that must match a row of ``parent``: its id, then any columns of the same name."""

    columns: tuple[str, ...]
    parent: "Table"

    @property
    def parent_columns(self) -> tuple[str, ...]:
        return (self.parent.id, *self.columns[1:])


@dataclass(frozen=True)
class CheckConstraint:
    """A named SQL condition that no row may make false."""

    name: str
    condition: str


@dataclass(frozen=True, eq=False)
class Table:
    """A model table. ``named_in`` lists the sheet columns that hold its natural key."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[CheckConstraint, ...] = ()
    named_in: tuple[str, ...] = ()
    level: str | None = None

    @property
    def id(self) -> str:
        """The surrogate key of a catalog or entity."""
        return self.fields[0].name

    @property
    def natural_key(self) -> str:
        """The name, label or code by which deliveries identify a catalog value or entity."""
        return self.fields[1].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[Field]:
        """The fields besides the natural key that the sheet fills."""
        return [field for field in self.fields if field.source]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def parent_of(self, field: Field) -> "Table | None":
        """The table that ``field`` holds an id of, if any."""
        return next(
            (key.parent for key in self.foreign_keys if key.columns == (field.name,)),
            None,
        )


def _define_name_catalog(name: str, *named_in: str) -> Table:
    return Table(
        name,
        (Field(f"id_{name}"), Field(f"nombre_{name}", "string", 50)),
        primary_key=(f"id_{name}",),
        unique=((f"nombre_{name}",),),
        named_in=named_in,
    )


def _define_level_catalog(name: str, named_in: str) -> Table:
    level = f"nivel_{name}"
    return Table(
        name,
        (
            Field(f"id_{name}"),
            Field(f"nombre_{name}", "string", 20),
            Field(level, "int"),
        ),
        primary_key=(f"id_{name}",),
        unique=((f"nombre_{name}",), (level,)),
        checks=(
            CheckConstraint(
                f"ck_{name}_nivel", f"{level} BETWEEN 1 AND {CRITICAL_LEVEL}"
            ),
        ),
        named_in=(named_in,),
        level=level,
    )


SECTOR = _define_name_catalog("sector_economico", "sector_organizacion")
COUNTRY = _define_name_catalog("pais", "pais_organizacion", "pais_residencia_usuario")
VECTOR = _define_name_catalog("vector_ataque", "vector_ataque")
SEVERITY = _define_level_catalog("severidad_incidente", "severidad_incidente")
CATEGORY = _define_level_catalog(
    "categoria_sensibilidad", "categoria_sensibilidad_dato"
)

DATA_TYPE = Table(
    "tipo_dato_expuesto",
    (
        Field("id_tipo_dato_expuesto"),
        Field("nombre_tipo_dato_expuesto", "string", 50),
        Field("id_categoria_sensibilidad", source="categoria_sensibilidad_dato"),
    ),
    primary_key=("id_tipo_dato_expuesto",),
    unique=(("nombre_tipo_dato_expuesto",),),
    foreign_keys=(ForeignKey(("id_categoria_sensibilidad",), CATEGORY),),
    named_in=("tipo_dato_expuesto",),
)

ORGANIZATION = Table(
    "organizacion",
    (
        Field("id_organizacion"),
        Field("nombre_organizacion", "string", 100),
        Field("id_sector_economico", source="sector_organizacion"),
        Field("id_pais_organizacion", source="pais_organizacion"),
        Field(
            "tamano_empleado_organizacion",
            "int",
            source="tamano_empleados_organizacion",
        ),
    ),
    primary_key=("id_organizacion",),
    unique=(("nombre_organizacion",),),
    foreign_keys=(
        ForeignKey(("id_sector_economico",), SECTOR),
        ForeignKey(("id_pais_organizacion",), COUNTRY),
    ),
    checks=(
        CheckConstraint("ck_organizacion_tamano", "tamano_empleado_organizacion > 0"),
    ),
    named_in=("nombre_organizacion",),
)

BREACH = Table(
    "brecha_seguridad",
    (
        Field("id_brecha_seguridad"),
        Field("codigo_brecha", "string", 10),
        Field("id_organizacion", source="nombre_organizacion"),
        Field("id_vector_ataque", source="vector_ataque"),
        Field("id_severidad_incidente", source="severidad_incidente"),
        Field("fecha_ocurrencia_brecha", "date", source="fecha_ocurrencia"),
        Field("fecha_deteccion_brecha", "date", source="fecha_deteccion"),
        Field(
            "registros_afectados_total_brecha",
            "int",
            source="registros_afectados_total",
        ),
        Field(
            "costo_estimado_total_brecha",
            "decimal(15,2)",
            source="costo_estimado_total",
        ),
    ),
    primary_key=("id_brecha_seguridad",),
    unique=(("codigo_brecha",), ("id_brecha_seguridad", "id_organizacion")),
    foreign_keys=(
        ForeignKey(("id_organizacion",), ORGANIZATION),
        ForeignKey(("id_vector_ataque",), VECTOR),
        ForeignKey(("id_severidad_incidente",), SEVERITY),
    ),
    checks=(
        CheckConstraint(
            "ck_brecha_fechas", "fecha_deteccion_brecha >= fecha_ocurrencia_brecha"
        ),
        CheckConstraint("ck_brecha_registros", "registros_afectados_total_brecha >= 0"),
        CheckConstraint("ck_brecha_costo", "costo_estimado_total_brecha >= 0"),
    ),
    named_in=("codigo_brecha",),
)

USER = Table(
    "usuario",
    (
        Field("id_usuario"),
        Field("codigo_usuario", "string", 10),
        Field("pseudonimo_usuario", "string", 50, source="pseudonimo_usuario"),
        Field("email_hash_usuario", "string", 32, source="email_hash_usuario"),
        Field("id_pais_residencia_usuario", source="pais_residencia_usuario"),
        Field("id_organizacion", source="nombre_organizacion"),
        Field("fecha_registro_usuario", "date", source="fecha_registro_usuario"),
    ),
    primary_key=("id_usuario",),
    unique=(
        ("codigo_usuario",),
        ("pseudonimo_usuario",),
        ("email_hash_usuario",),
        ("id_usuario", "id_organizacion"),
    ),
    foreign_keys=(
        ForeignKey(("id_pais_residencia_usuario",), COUNTRY),
        ForeignKey(("id_organizacion",), ORGANIZATION),
    ),
    checks=(
        CheckConstraint(
            "ck_usuario_email_hash", r"email_hash_usuario RLIKE r'\A[0-9a-f]{32}\z'"
        ),
    ),
    named_in=("codigo_usuario",),
)

# One data type of one user exposed in one breach. The two composite foreign keys say that the
# breach and the user belong to the same organization.
EXPOSURE = Table(
    "brecha_usuario_tipo_dato",
    (
        Field("id_brecha_seguridad"),
        Field("id_usuario"),
        Field("id_tipo_dato_expuesto"),
        Field("id_organizacion"),
        Field("fecha_notificacion_usuario", "date"),
    ),
    primary_key=("id_brecha_seguridad", "id_usuario", "id_tipo_dato_expuesto"),
    foreign_keys=(
        ForeignKey(("id_brecha_seguridad", "id_organizacion"), BREACH),
        ForeignKey(("id_usuario", "id_organizacion"), USER),
        ForeignKey(("id_tipo_dato_expuesto",), DATA_TYPE),
    ),
)

# Files of exposures may carry a copy of the breach's detection date, so that a report on one year
# can skip the other years. The copy cannot go stale, as stored breaches never change.
DETECTION_DATE_COPY_COLUMN = "copia_fecha_deteccion"
DATED_EXPOSURE = replace(
    EXPOSURE, fields=(*EXPOSURE.fields, Field(DETECTION_DATE_COPY_COLUMN, "date"))
)

# The column that a catalog table gains when it lies in several folders, as after a merge.
PART_COLUMN = "parte"

NAME_CATALOGS = (SECTOR, COUNTRY, VECTOR)
LEVEL_CATALOGS = (SEVERITY, CATEGORY)
CATALOGS = (*NAME_CATALOGS, *LEVEL_CATALOGS, DATA_TYPE)
ENTITIES = (DATA_TYPE, ORGANIZATION, BREACH, USER)

# Parents come before their children.
KEYED_TABLES = (*NAME_CATALOGS, *LEVEL_CATALOGS, *ENTITIES)
TABLES = (*KEYED_TABLES, EXPOSURE)

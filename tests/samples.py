"""Sample tables for tests. All names, codes, hashes and corrupted values are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from breachlake import sheet
from breachlake.functions.text import BYTE_ORDER_MARK
from breachlake.schema import TABLES
from breachlake.sources.batch_files import LINES_SCHEMA
from breachlake.sources.tables import LINES_TABLE, SHEET_TABLE

SCHEMAS = {table.name: table.ddl for table in TABLES} | {
    SHEET_TABLE: sheet.SCHEMA,
    LINES_TABLE: LINES_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(15,2)": pa.decimal128(15, 2),
}

# Severity IDs deliberately differ from their levels.
LOW, MEDIUM, HIGH, CRITICAL = 2, 4, 1, 3
_SEVERITY_LEVELS = [
    (LOW, "Baja", 1),
    (MEDIUM, "Media", 2),
    (HIGH, "Alta", 3),
    (CRITICAL, "Critica", 4),
]
ALIAS = 1
ADDRESS = 2
FINGERPRINT = 3
UNCLASSIFIED = 4
UNKNOWN_ID = 9000

CATALOGS = {
    "sector_economico": [(1, "Banca"), (2, "Salud; pública")],
    "pais": [(1, "Norlandia"), (5, "Surlandia")],
    "vector_ataque": [(1, "Engaño"), (2, 'Robo "físico"')],
    "severidad_incidente": _SEVERITY_LEVELS,
    "categoria_sensibilidad": _SEVERITY_LEVELS,
    "tipo_dato_expuesto": [
        (ALIAS, "Alias", LOW),
        (ADDRESS, "Dirección", MEDIUM),
        (FINGERPRINT, "Huella", CRITICAL),
        (UNCLASSIFIED, "Otro", UNKNOWN_ID),
    ],
    "organizacion": [(1, "Acme", 1, 1, 10), (2, "Bolt", 2, 5, 20)],
}

EDGE_CASE_NAMES = [
    "Coma, y Cía.",
    'Las "Comillas"',
    "Punto; coma",
    "Barra \\ final\\",
    '\\"',
    " espacios ",
    "Añil",
    "An\N{COMBINING TILDE}il",
    "ANIL",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}ncho",
    "\U0001f600 cara",
    "#almohadilla",
]

# Valid and invalid boundary inputs for the column formats, keyed by SQL type.
EDGE_CASE_VALUES = {
    "int": [
        *(" 12 ", "+12", "007", "-3", "0", "2147483647"),
        *("12.0", "1e3", "2147483648", "\t5", "\N{FULLWIDTH DIGIT FIVE}"),
    ],
    "decimal(15,2)": [
        *("12.345", "-0.004", "-1", " 7\r"),
        *("1.", ".5", "1,5", "9999999999999.995", "NaN"),
    ],
    "date": [
        "2026-3-7",
        "2026-02-30",
        "0000-01-01",
        "0001-01-01",
        " 2026-01-05\r",
        "2026-01-05\n",
    ],
    "string": [
        *("Crítica", "critica", "Cri\N{COMBINING ACUTE ACCENT}tica", "Alta "),
        *("A" * 32, "a" * 32 + "\n", "é" * 6000),
    ],
}


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split(" ") for field in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_breach(
    breach_id,
    detection_date=date(2026, 1, 11),
    severity=HIGH,
    organization=1,
    vector=1,
    days=10,
    records=5,
    cost=100,
):
    occurrence_date = detection_date - timedelta(days)
    amount = None if cost is None else Decimal(cost)
    code = f"BR-{breach_id:05}"
    return (
        breach_id,
        code,
        organization,
        vector,
        severity,
        occurrence_date,
        detection_date,
        records,
        amount,
    )


def make_user(user_id, organization=1, code=None):
    code = code or f"US-{user_id:06}"
    return (
        user_id,
        code,
        f"p{user_id}",
        f"{user_id:032x}",
        1,
        organization,
        date(2020, 1, 1),
    )


def make_exposure(
    breach_id,
    user_id,
    data_type=FINGERPRINT,
    organization=1,
    notified=date(2026, 12, 1),
):
    return (breach_id, user_id, data_type, organization, notified)


def make_sheet_values(breach_number=1, user_number=1, **overrides) -> list:
    """Return the 19 string values of a valid sheet row, with `overrides` applied."""
    values = dict(
        nombre_organizacion="Acme",
        sector_organizacion="Banca",
        pais_organizacion="Norlandia",
        tamano_empleados_organizacion="10",
        codigo_brecha=f"BR-{breach_number:05}",
        fecha_ocurrencia="2026-01-01",
        fecha_deteccion="2026-01-11",
        vector_ataque="Engaño",
        severidad_incidente="Alta",
        registros_afectados_total="5",
        costo_estimado_total="100.00",
        codigo_usuario=f"US-{user_number:06}",
        pseudonimo_usuario=f"p{user_number}",
        email_hash_usuario=f"{user_number:032x}",
        pais_residencia_usuario="Norlandia",
        fecha_registro_usuario="2020-01-01",
        tipo_dato_expuesto="Huella",
        categoria_sensibilidad_dato="Critica",
        fecha_notificacion_usuario="2026-02-01",
    )
    assert set(overrides) <= set(values)
    return list((values | overrides).values())


def make_sheet_rows(*batches: list[list]) -> list[tuple]:
    """Flatten batches into sheet rows, each prefixed with a row ID and its batch number."""
    rows = [
        (batch_number, values)
        for batch_number, batch in enumerate(batches, 1)
        for values in batch
    ]
    return [
        (10 * index, batch_number, *values)
        for index, (batch_number, values) in enumerate(rows, 1)
    ]


def csv_line(values: list, quote_all: bool = False) -> str:
    def format_field(value):
        if value is None:
            return ""
        if quote_all or value == "" or "," in value or '"' in value:
            return '"' + value.replace('"', '""') + '"'
        return value

    return ",".join(map(format_field, values)).replace("\n", " ")


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate tables with many ties, nulls, duplicates, orphaned keys and adversarial strings."""
    rng = random.Random(seed)
    return {
        **CATALOGS,
        **_generate_edge_case_model(rng),
        **_generate_edge_case_batches(rng),
    }


def _generate_edge_case_model(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_value(*common, rare=UNKNOWN_ID):
        return rare if rng.random() < 0.08 else rng.choice(common)

    names = [
        "Acme",
        "Bolt",
        *EDGE_CASE_NAMES,
        "",
        "dos\nlíneas",
        "retorno\r\nfinal\r",
        "x" * 101,
    ]
    organizations = [
        (
            org_id,
            name,
            sample_value(1, 2),
            sample_value(1, 5),
            sample_value(10, 500, 0, rare=None),
        )
        for org_id, name in enumerate(names, 1)
    ]
    boundary_dates = [
        date(2025, 10, 2),
        date(2026, 10, 2),
        date(2026, 10, 7),
        date(2023, 2, 28),
    ]
    boundary_dates += [
        date(2024, 2, 29),
        date(2021, 1, 31),
        date(2025, 10, 7),
        date(2026, 3, 15),
    ]
    detection_dates = [
        day + timedelta(offset) for day in boundary_dates for offset in (0, -1, 1)
    ] * 2
    breaches = [
        make_breach(
            breach_id,
            detection_date,
            severity=sample_value(HIGH, CRITICAL, CRITICAL, HIGH, MEDIUM),
            organization=sample_value(*range(1, len(names))),
            vector=sample_value(1, 2),
            days=rng.choice([0, 3, 400, 400, -2]),
            records=sample_value(0, 7, 2**31 - 1, -1, rare=None),
            cost=sample_value("0.00", "0.05", "-12.30", "9999999999999.99", rare=None),
        )
        for breach_id, detection_date in enumerate(detection_dates, 1)
    ]
    hashes = [
        None,
        "",
        "0" * 32,
        "abc",
        "ab" * 16,
        "AB" * 16,
        "ab" * 16 + "\n",
        "c" * 32,
    ]
    codes = {1: "US-002823", 2: "us-002823", 3: "ÚS-002823", 4: "US-002823 "}
    users = [
        (
            user_id,
            codes.get(user_id, f"US-{user_id:06}"),
            rng.choice(["", "eco", "Eco", "y" * 51] + [f"p{user_id}"] * 12),
            rng.choice(hashes + [f"{user_id:032x}"] * 8),
            sample_value(1, 5),
            sample_value(1, 1, 2, 3),
            sample_value(date(2020, 1, 1), date(2025, 10, 2), rare=None),
        )
        for user_id in range(1, 41)
    ]
    exposures = []
    for _ in range(420):
        breach = rng.choice(breaches[:-3])
        user_ids = [1 + (breach[0] // 4 * 3 + offset) % 36 for offset in range(3)]
        notification_date = breach[6] + timedelta(
            rng.choice([-1, 0, 0, 7, 14, 15, 22, 30])
        )
        row = make_exposure(
            sample_value(breach[0]),
            sample_value(*user_ids, rare=UNKNOWN_ID + breach[0] // 8),
            sample_value(ALIAS, ADDRESS, FINGERPRINT, UNCLASSIFIED),
            sample_value(breach[2], breach[2], 1),
            sample_value(notification_date, rare=None),
        )
        exposures += [row] * rng.choice([1, 1, 1, 3])
    return {
        "organizacion": organizations,
        "brecha_seguridad": breaches,
        "usuario": users,
        "brecha_usuario_tipo_dato": exposures,
    }


def _generate_edge_case_batches(rng: random.Random) -> dict[str, list[tuple]]:
    def make_random_row(**overrides):
        defaults = dict(
            nombre_organizacion=rng.choice(
                ["Acme"] * 20 + ["Nueva", "Bolt", *EDGE_CASE_NAMES]
            ),
            pais_residencia_usuario=rng.choice(
                ["Norlandia", "NORLANDIA", "Estelandia"]
            ),
            severidad_incidente=rng.choice(["Alta", "Crítica", "Critica", "Baja"]),
            tipo_dato_expuesto=rng.choice(["Huella", "Alias", "Voz"]),
            fecha_notificacion_usuario=rng.choice(
                ["2026-02-01", "2026-02-01\r", "2026-01-02"]
            ),
        )
        return make_sheet_values(
            rng.randint(40, 56), rng.randint(25, 50), **defaults | overrides
        )

    clean = [
        make_sheet_values(breach, user) for breach in (60, 61) for user in (60, 61, 10)
    ]
    conflicting = [make_random_row() for _ in range(150)]
    corrupted = [
        make_random_row(**{column: value})
        for column, column_format in sheet.COLUMN_FORMATS.items()
        for value in [None, "", " ", *EDGE_CASE_VALUES[column_format.sql_type]]
    ] + [sheet.COLUMNS]
    redelivered = [
        make_sheet_values(61, n, fecha_notificacion_usuario="2026-01-02")
        for n in (60, 62)
    ]

    valid_line = csv_line(clean[0])
    files = {
        "a limpio.csv": [sheet.HEADER, *map(csv_line, clean + conflicting)],
        "b+50%=x.csv": [
            f"{line}\r"
            for line in (BYTE_ORDER_MARK + sheet.HEADER, *map(csv_line, corrupted))
        ],
        "Cañón.csv": [
            sheet.HEADER,
            *(csv_line(row, quote_all=True) for row in conflicting[::-3]),
        ],
        "roto.csv": [
            sheet.HEADER,
            "",
            None,
            valid_line + ",",
            valid_line[5:],
            valid_line,
        ],
        "comillas.csv": [
            sheet.HEADER,
            '"' + valid_line,
            'a"b' + valid_line[4:],
            valid_line,
        ],
        "barras.csv": [
            sheet.HEADER,
            '"a\\"b"' + valid_line[4:],
            '"a\\\\"' + valid_line[4:],
            valid_line + "\r\r",
        ],
        "mayusculas.csv": [sheet.HEADER.upper(), valid_line],
        "dos marcas.csv": [
            2 * BYTE_ORDER_MARK + sheet.HEADER,
            csv_line(make_sheet_values(70, 70)),
        ],
        "sin encabezado.csv": [valid_line, sheet.HEADER, valid_line],
        "solo encabezado.csv": [sheet.HEADER],
        "vacio.csv": [None],
    }
    lines = [
        (name, n, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines, 1)
    ]
    lines += [
        ("huecos.csv", 3, sheet.HEADER),
        ("huecos.csv", 4, valid_line),
        ("huecos.csv", 9, valid_line),
    ]
    rows = make_sheet_rows(clean, conflicting, corrupted, redelivered)
    rng.shuffle(lines)
    rng.shuffle(rows)
    return {SHEET_TABLE: rows, LINES_TABLE: lines}

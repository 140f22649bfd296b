"""Tests for format validation, text normalization and CSV parsing. Malformed values are synthetic."""

import csv
import random
import unicodedata
from decimal import Decimal

import pytest

from breachlake import sheet
from breachlake.functions import forms
from breachlake.functions.delimited import CHECKED_DIALECT, UNCHECKED_DIALECT
from breachlake.functions.text import fold_case_and_accents
from breachlake.operators.frames import create_literal_df
from breachlake.session import overridden
from tests import samples
from tests.support import rows_of

PARSING_CASES = {
    "INTEGER": {
        " 12 ": 12,
        "+12\r": 12,
        "-2147483648": -(2**31),
        "0" * 50 + "7": 7,
        "2147483648": None,
        "12.0": None,
        "\t12": None,
        "": None,
    },
    "MONEY": {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        "12.344" + "9" * 50: Decimal("12.34"),
        "9999999999999.994": Decimal("9999999999999.99"),
        "9999999999999.995": None,
        "1e3": None,
        "1.": None,
    },
    "DATE": {
        "2024-02-29\r": "2024-02-29",
        "0001-01-01": "0001-01-01",
        "2026-02-29": None,
        "2026-3-7": None,
        "0000-01-01": None,
        "2026-01-05 00:00": None,
        "2026-01-05\n": None,
    },
    "LABEL": {"Crítica": "Critica", "Baja": "Baja", "baja": None, "Alta ": None},
    "HASH": {
        "aB" * 16: "ab" * 16,
        "a" * 31: None,
        "a" * 32 + "\n": None,
        "g" * 32: None,
    },
}


def evaluate_expression(spark, expression, inputs):
    df = create_literal_df(spark, "given string", [(text,) for text in inputs])
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("form", PARSING_CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, form, ansi):
    cases = PARSING_CASES[form] | {None: None}
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, f"string({getattr(forms, form).typed('given')})", cases
        )
    assert parsed == [None if value is None else str(value) for value in cases.values()]


def test_max_length_counts_code_points(spark):
    inputs = ["\N{GRINNING FACE}" * 3, "abcd", "", " "]
    assert evaluate_expression(spark, forms.text(3).accepts("given"), inputs) == [
        True,
        False,
        False,
        True,
    ]


def test_reports_first_validation_error_checking_format_before_range(spark):
    rows = samples.make_sheet_rows(
        [
            samples.make_sheet_values(fecha_notificacion_usuario="2020-01-01"),
            samples.make_sheet_values(
                tamano_empleados_organizacion="0", tipo_dato_expuesto=None
            ),
            samples.make_sheet_values(
                costo_estimado_total="-1", fecha_deteccion="2025-12-31"
            ),
            samples.make_sheet_values(costo_estimado_total="-0.004"),
        ]
    )
    validated_df = sheet.with_validation_error(
        create_literal_df(spark, sheet.SCHEMA, rows)
    )
    assert rows_of(validated_df.select("motivo", "columna")) == [
        (None, None),
        ("sin_forma", "tipo_dato_expuesto"),
        ("fuera_de_rango", "fecha_deteccion"),
        (None, None),
    ]


def test_case_and_accent_folding_matches_unicodedata(spark):
    def fold(text):
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            c for c in decomposed if unicodedata.category(c)[0] != "M"
        ).lower()

    inputs = [
        *samples.EDGE_CASE_NAMES,
        "İSTANBUL",
        "Straße",
        "Łódź",
        "ΟΔΌΣ",
        "한글",
        "ﬁn",
        "हिन्दी",
        "",
    ]
    assert evaluate_expression(
        spark, fold_case_and_accents("given"), [*inputs, None]
    ) == [*map(fold, inputs), None]


def split(spark, dialect, lines, num_fields):
    values_expr = (
        f"transform({dialect.split('given')}, field -> {dialect.value('field')})"
    )
    return evaluate_expression(
        spark,
        f"if({dialect.is_well_formed('given', num_fields)}, {values_expr}, NULL)",
        lines,
    )


def test_checked_dialect_distinguishes_null_from_empty_and_rejects_malformed_quotes(
    spark,
):
    lines = [
        ',""',
        '"a,""b""",c\\',
        'a"b,c',
        '"a"b,c',
        '"a,b',
        "a",
        "a,b,c",
        ' "a",b',
        "",
    ]
    assert split(spark, CHECKED_DIALECT, lines, 2) == [
        [None, ""],
        ['a,"b"', "c\\"],
        *[None] * 7,
    ]


def test_unchecked_dialect_applies_backslash_escapes_only_inside_quotes(spark):
    lines = [',""', r'"a\"b\\",c\d', r'"\n""",x', r'"a\",b']
    assert split(spark, UNCHECKED_DIALECT, lines, 2) == [
        ["", ""],
        ['a"b\\', "c\\d"],
        ['n"', "x"],
        None,
    ]


def test_checked_dialect_matches_stdlib_csv_reader(spark):
    rng = random.Random(3)
    rows = [
        ["".join(rng.choices('a ,"\\é;', k=rng.randint(1, 6))) for _ in range(3)]
        for _ in range(300)
    ]
    lines = [samples.csv_line(row, quote_all=rng.random() < 0.3) for row in rows]
    assert split(spark, CHECKED_DIALECT, lines, 3) == list(csv.reader(lines)) == rows


@pytest.mark.parametrize("dialect", [CHECKED_DIALECT, UNCHECKED_DIALECT])
def test_large_field_is_not_truncated(spark, dialect):
    value = 'x",' * 100_000
    assert split(spark, dialect, [samples.csv_line([value, "y"])], 2) == [[value, "y"]]

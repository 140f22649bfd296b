"""Helpers for aliasing SQL expressions, and expressions shared by several reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from breachlake.schema import CRITICAL_LEVEL, HIGH_LEVEL

DAYS_TO_DETECTION = "datediff(fecha_deteccion_brecha, fecha_ocurrencia_brecha)"
IS_CRITICAL_DATA = f"(nivel_categoria_sensibilidad <=> {CRITICAL_LEVEL})"
IS_SEVERE = f"(nivel_severidad_incidente >= {HIGH_LEVEL})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, e.g. ``agg(*aliased_columns(filas="count(*)"))``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def combine_balanced(operator: str, terms: Sequence[str]) -> str:
    """Combine ``terms`` as a balanced tree, which the planner handles better than a long chain."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({combine_balanced(operator, terms[:middle])} {operator} {combine_balanced(operator, terms[middle:])})"


def sql_date(value: date | None) -> str:
    """Format a date as SQL; None means the current date in the session time zone."""
    return f"DATE '{value.isoformat()}'" if value else "current_date()"


def month_number(date_expr: str) -> str:
    """Return SQL for a sequential month index, for window frames that span months with no data."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def in_year_ending(date_expr: str, end_date: str) -> str:
    """Return SQL that checks whether ``date_expr`` is in the 12 months ending on ``end_date``.

    Both bounds are inclusive, and one year before February 29 is February 28.
    """
    return f"({date_expr} >= add_months({end_date}, -12) AND {date_expr} <= {end_date})"

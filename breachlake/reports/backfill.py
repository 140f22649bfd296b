"""Backfill of the critical breaches report for every month end in a period."""

from datetime import date

from pyspark.sql import DataFrame

from breachlake.functions.expressions import (
    in_year_ending,
    month_number,
    aliased_columns,
    sql_date,
)
from breachlake.model import Model
from breachlake.operators.frames import union_all
from breachlake.operators.joins import prepare_lookup
from breachlake.reports.critical import reportable, severe_breaches
from breachlake.reports.indicators import flagged_users, impact
from breachlake.scratch import materialize

_BREACH_ID = "id_brecha_seguridad"
_SPAN_COLUMNS = ["from_month", "to_month"]


def build_month_end_summaries(
    model: Model, first_month: date, last_month: date
) -> DataFrame:
    """Return the reported breach count, distinct user count and largest breach per month end.

    Each breach is reported for a contiguous span of months. Totals are computed per span in a
    single pass over the exposures, and only those few totals are exploded by month.
    """
    first_index, last_index = (
        day.year * 12 + day.month for day in (first_month, last_month)
    )
    spans = prepare_lookup(_compute_reporting_spans(model, first_index, last_index))
    users = materialize(
        flagged_users(model, model.exposures.join(spans, _BREACH_ID), spans.columns)
    )
    critical_breaches = prepare_lookup(
        impact(users, spans.columns).filter("expuso_dato_critico")
    )

    most_users_first = "struct(-usuarios_afectados AS sort_key, codigo_brecha)"
    breach_totals = (
        critical_breaches.join(model.breaches, _BREACH_ID)
        .groupBy(*_SPAN_COLUMNS)
        .agg(*aliased_columns(breaches="count(*)", largest=f"min({most_users_first})"))
    )
    user_totals = _count_users_per_span(
        users.join(critical_breaches, _BREACH_ID, "semi")
    )
    month_spine = model.spark.range(
        first_index, last_index + 1, numPartitions=1
    ).selectExpr(
        "int(id) AS from_month", "int(id) AS to_month", "0L AS breaches", "0L AS users"
    )
    month_end = (
        f"last_day(add_months({sql_date(first_month)}, month_index - {first_index}))"
    )
    return (
        union_all([breach_totals, user_totals, month_spine])
        .selectExpr("*", "explode(sequence(from_month, to_month)) AS month_index")
        .groupBy(*aliased_columns(fecha_referencia=month_end))
        .agg(
            *aliased_columns(
                brechas="sum(breaches)",
                usuarios_distintos="sum(users)",
                brecha_mayor="min(largest).codigo_brecha",
                usuarios_brecha_mayor="-min(largest).sort_key",
            )
        )
    )


def _compute_reporting_spans(
    model: Model, first_index: int, last_index: int
) -> DataFrame:
    """Return, per severe breach, the period's months whose trailing year includes its detection."""
    detection_date = "fecha_deteccion_brecha"
    anniversary_month_end = f"last_day(add_months({detection_date}, 12))"
    end_offset = f"if({in_year_ending(detection_date, anniversary_month_end)}, 12, 11)"
    spans = severe_breaches(reportable(model)).selectExpr(
        _BREACH_ID,
        f"greatest({month_number(detection_date)}, {first_index}) AS from_month",
        f"least({month_number(detection_date)} + {end_offset}, {last_index}) AS to_month",
    )
    return spans.filter("from_month <= to_month")


def _count_users_per_span(users: DataFrame) -> DataFrame:
    """Count users by span after trimming each user's spans so that they do not overlap.

    A month's distinct user count is then a simple sum. A span that starts later never ends earlier,
    so each span only needs to be trimmed against the previous one.
    """
    previous_end = (
        "lag(to_month) OVER (PARTITION BY id_usuario ORDER BY from_month, to_month)"
    )
    return (
        users.select("id_usuario", *_SPAN_COLUMNS)
        .distinct()
        .selectExpr(
            f"greatest(from_month, {previous_end} + 1) AS from_month", "to_month"
        )
        .filter("from_month <= to_month")
        .groupBy(*_SPAN_COLUMNS)
        .agg(*aliased_columns(users="count(*)"))
    )

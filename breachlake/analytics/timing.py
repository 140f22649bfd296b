"""Time-based analytics: notification delays, missed deadlines and repeat exposures."""

from datetime import date

from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns, sql_date
from breachlake.model import Model
from breachlake.operators.joins import prepare_lookup
from breachlake.operators.quantiles import discrete_quantiles
from breachlake.operators.skew import repartition_unless_skewed, split_by_hot_keys
from breachlake.schema import EXPOSURE

_BREACH = "id_brecha_seguridad"
_NOTIFIED = "fecha_notificacion_usuario"


def compute_delays_by_organization(model: Model) -> DataFrame:
    """Compute exact quantiles of the days from detection to first notification per organization."""
    first_notifications = model.exposures.groupBy(*EXPOSURE.primary_key).agg(
        *aliased_columns(notified=f"min({_NOTIFIED})")
    )
    delays = (
        first_notifications.groupBy(_BREACH, "notified")
        .agg(*aliased_columns(casos="count(*)"))
        .join(model.breaches, _BREACH)
        .selectExpr("*", "datediff(notified, fecha_deteccion_brecha) AS delay")
    )
    percentiles = {"dias_p50": 50, "dias_p90": 90, "dias_maximo": 100}
    return (
        discrete_quantiles(delays, "id_organizacion", "delay", "casos", percentiles)
        .join(model.organizations, "id_organizacion")
        .selectExpr(
            "nombre_organizacion",
            "filas AS casos",
            "nulos AS sin_notificar",
            *percentiles,
        )
    )


def compute_delays_by_vector(model: Model) -> DataFrame:
    """Compute p50, p90 and p99 of the days from occurrence to notification per attack vector.

    A histogram of whole days is exact and no larger than a quantile sketch.
    """
    delays = (
        model.exposures.filter(f"{_NOTIFIED} IS NOT NULL")
        .groupBy(_BREACH, _NOTIFIED)
        .agg(*aliased_columns(notices="count(*)"))
        .join(model.breaches, _BREACH)
        .join(model.vectors, "id_vector_ataque")
        .selectExpr("*", f"datediff({_NOTIFIED}, fecha_ocurrencia_brecha) AS delay")
    )
    percentiles = {"dias_p50": 50, "dias_p90": 90, "dias_p99": 99}
    quantiles = discrete_quantiles(
        delays, "nombre_vector_ataque", "delay", "notices", percentiles
    )
    return quantiles.drop("nulos")


def find_missed_deadlines(
    model: Model, deadline_days: int, as_of: date | None
) -> DataFrame:
    """Return breaches that missed their notification deadline by ``as_of`` (default: today).

    Each row includes on-time, late and pending user counts. A user counts as notified only once
    every one of their exposed data types has a notification.
    """
    as_of_sql = sql_date(as_of)
    deadline_sql = f"date_add(fecha_deteccion_brecha, {deadline_days}) AS fecha_limite"
    due_breaches = model.breaches.selectExpr("*", deadline_sql).filter(
        f"fecha_limite < {as_of_sql}"
    )
    notification_counts = (
        model.by_user(model.exposures)
        .groupBy(*EXPOSURE.primary_key)
        .agg(
            *aliased_columns(
                notified=f"min({_NOTIFIED}) FILTER (WHERE {_NOTIFIED} <= {as_of_sql})"
            )
        )
        .groupBy(_BREACH, "id_usuario")
        .agg(
            *aliased_columns(told="if(count(notified) = count(*), max(notified), NULL)")
        )
        .groupBy(_BREACH, "told")
        .agg(*aliased_columns(users="count(*)"))
    )
    return (
        notification_counts.join(due_breaches, _BREACH)
        .groupBy(_BREACH, "codigo_brecha", "fecha_limite")
        .agg(
            *aliased_columns(
                a_tiempo="sum(if(told <= fecha_limite, users, 0))",
                tarde="sum(if(told > fecha_limite, users, 0))",
                pendientes="sum(if(told IS NULL, users, 0))",
            )
        )
        .filter("tarde + pendientes > 0")
        .drop(_BREACH)
    )


def count_prior_exposures(model: Model) -> DataFrame:
    """Count users per breach: total, exposed on an earlier day, and with a new data type leaked."""
    detection_dates = model.breaches.select(_BREACH, "fecha_deteccion_brecha")
    exposures = model.with_parent(model.exposures, detection_dates, _BREACH).selectExpr(
        _BREACH,
        "id_usuario",
        "id_tipo_dato_expuesto AS type_id",
        "fecha_deteccion_brecha AS detected",
    )
    return (
        _with_first_exposure_dates(model, exposures)
        .groupBy(_BREACH, "id_usuario")
        .agg(
            *aliased_columns(
                hit_before="bool_or(detected > first_day)",
                has_new_type="bool_or(detected = first_day_of_type)",
            )
        )
        .groupBy(_BREACH)
        .agg(
            *aliased_columns(
                usuarios_afectados="count(*)",
                reincidentes="count_if(hit_before)",
                con_dato_nuevo="count_if(has_new_type)",
            )
        )
        .join(model.breaches, _BREACH)
        .select("codigo_brecha", "usuarios_afectados", "reincidentes", "con_dato_nuevo")
    )


def _with_first_exposure_dates(model: Model, exposures: DataFrame) -> DataFrame:
    """Add the earliest detection date per user and per (user, data type).

    The window functions need one shuffle. Hot keys, whose rows are too many for a single task, are
    aggregated and joined back instead.
    """
    non_hot_df, hot_df = split_by_hot_keys(exposures, "id_usuario", model.hot_users)
    user_window = "OVER (PARTITION BY id_usuario) AS first_day"
    result = repartition_unless_skewed(
        non_hot_df, "id_usuario", [], model.exposure_tasks
    ).selectExpr(
        "*",
        "min(detected) OVER (PARTITION BY id_usuario, type_id) AS first_day_of_type",
        f"min(detected) {user_window}",
    )
    if not model.hot_users:
        return result
    first_dates = (
        hot_df.groupBy("id_usuario", "type_id")
        .agg(*aliased_columns(first_day_of_type="min(detected)"))
        .selectExpr("*", f"min(first_day_of_type) {user_window}")
    )
    return result.unionByName(
        hot_df.join(prepare_lookup(first_dates), ["id_usuario", "type_id"])
    )

"""Business rule validation and informational checks for a loaded model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from breachlake.functions.expressions import aliased_columns
from breachlake.model import Model
from breachlake.operators.frames import union_all

_IS_NOTIFIED_BEFORE_DETECTION = "fecha_notificacion_usuario < fecha_deteccion_brecha"
_ORGANIZATIONS_DIFFER = "id_organizacion_brecha <> id_organizacion_usuario"


def compare_row_counts(model: Model, expected_counts: Mapping[str, int]) -> DataFrame:
    """Return each table's row count and its expected count, or null if none is given."""
    expected_col = lit(None).cast("bigint")
    for table, row_count in expected_counts.items():
        expected_col = when(col("tabla") == table, row_count).otherwise(expected_col)
    return model.row_counts().withColumn("esperado", expected_col)


def summarize_rule_violations(model: Model) -> DataFrame:
    """Return one row with violation counts for the four post-load rules and an overall pass flag.

    Exposures are pre-aggregated and outer joined to breaches and users, checking two rules per join.
    """
    breaches = model.breaches.withColumnRenamed(
        "id_organizacion", "id_organizacion_brecha"
    )
    users = model.users.withColumnRenamed("id_organizacion", "id_organizacion_usuario")
    by_breach = (
        model.exposures.groupBy("id_brecha_seguridad", "fecha_notificacion_usuario")
        .agg(*aliased_columns(filas="count(*)"))
        .join(breaches, "id_brecha_seguridad", "right")
        .selectExpr(
            f"if({_IS_NOTIFIED_BEFORE_DETECTION}, filas, 0) AS notificaciones_antes_de_deteccion",
            "if(filas IS NULL, 1, 0) AS brechas_sin_exposicion",
        )
    )
    by_user = (
        model.exposures.join(breaches, "id_brecha_seguridad", "left")
        .groupBy("id_usuario", "id_organizacion_brecha")
        .agg(*aliased_columns(filas="count(*)"))
        .join(users, "id_usuario", "right")
        .selectExpr(
            f"if({_ORGANIZATIONS_DIFFER}, filas, 0) AS filas_con_organizacion_distinta",
            "if(filas IS NULL, 1, 0) AS usuarios_sin_exposicion",
        )
    )
    rules = [
        "notificaciones_antes_de_deteccion",
        "filas_con_organizacion_distinta",
        "brechas_sin_exposicion",
        "usuarios_sin_exposicion",
    ]
    return (
        union_all([by_breach, by_user])
        .agg(*aliased_columns(**{rule: f"coalesce(sum({rule}), 0)" for rule in rules}))
        .selectExpr("*", f"{' + '.join(rules)} = 0 AS pasa")
    )


def find_early_notifications(model: Model) -> DataFrame:
    """Find exposures notified before the breach was detected, with the difference in days."""
    return (
        model.exposures.join(model.breaches, "id_brecha_seguridad")
        .filter(_IS_NOTIFIED_BEFORE_DETECTION)
        .selectExpr(
            "codigo_brecha",
            "id_usuario",
            "id_tipo_dato_expuesto",
            "fecha_deteccion_brecha",
            "fecha_notificacion_usuario",
            "datediff(fecha_deteccion_brecha, fecha_notificacion_usuario) AS dias_antes",
        )
    )


def find_organization_mismatches(model: Model) -> DataFrame:
    """Find breach-user pairs that share exposures but belong to different organizations."""
    breaches = model.breaches.withColumnRenamed(
        "id_organizacion", "id_organizacion_brecha"
    )
    users = model.users.withColumnRenamed("id_organizacion", "id_organizacion_usuario")
    return (
        model.exposures.groupBy("id_brecha_seguridad", "id_usuario")
        .agg(*aliased_columns(filas="count(*)"))
        .join(breaches, "id_brecha_seguridad")
        .join(users, "id_usuario")
        .filter(_ORGANIZATIONS_DIFFER)
        .select(
            "codigo_brecha",
            "codigo_usuario",
            "id_organizacion_brecha",
            "id_organizacion_usuario",
            "filas",
        )
    )


def find_breaches_without_exposure(model: Model) -> DataFrame:
    """Find breaches that are not referenced by any exposure."""
    referenced_ids = model.exposures.select("id_brecha_seguridad").distinct()
    return model.breaches.join(referenced_ids, "id_brecha_seguridad", "anti").select(
        "id_brecha_seguridad",
        "codigo_brecha",
        "id_organizacion",
        "fecha_deteccion_brecha",
    )


def find_users_without_exposure(model: Model) -> DataFrame:
    """Find users who are not referenced by any exposure."""
    referenced_ids = model.exposures.select("id_usuario").distinct()
    return model.users.join(referenced_ids, "id_usuario", "anti").select(
        "id_usuario", "codigo_usuario", "id_organizacion"
    )


def find_multiple_notification_dates(model: Model) -> DataFrame:
    """Find breach-user pairs with more than one notification date.

    These cases are why the date is stored per exposure rather than per pair.
    """
    return (
        model.by_user(model.exposures)
        .groupBy("id_brecha_seguridad", "id_usuario")
        .agg(
            *aliased_columns(
                fechas="count(DISTINCT fecha_notificacion_usuario)",
                primera="min(fecha_notificacion_usuario)",
                ultima="max(fecha_notificacion_usuario)",
            )
        )
        .filter("fechas > 1")
    )


def find_late_registrations(model: Model) -> DataFrame:
    """Find users who registered after a breach that affects them; this is suspicious but allowed."""
    return (
        model.victims.join(model.breaches, "id_brecha_seguridad")
        .join(model.users, "id_usuario")
        .groupBy("id_usuario", "codigo_usuario", "fecha_registro_usuario")
        .agg(
            *aliased_columns(
                brechas="count(*)",
                ocurridas_antes="count_if(fecha_ocurrencia_brecha < fecha_registro_usuario)",
                detectadas_antes="count_if(fecha_deteccion_brecha < fecha_registro_usuario)",
            )
        )
        .filter("ocurridas_antes > 0")
        .drop("id_usuario")
    )

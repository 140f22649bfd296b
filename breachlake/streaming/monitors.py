"""Monitoring tables maintained by streams. None uses a watermark, so late data is never dropped."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from breachlake import sheet
from breachlake.functions.expressions import IS_CRITICAL_DATA, aliased_columns
from breachlake.model import Model
from breachlake.operators.joins import salted_join
from breachlake.reports import critical
from breachlake.sources.store import TableStore
from breachlake.streaming.sinks import (
    Publisher,
    deduplicate_stream,
    create_store_writer,
)

BATCH_QUALITY_TABLE = "calidad_por_lote"
BATCH_QUALITY_SCHEMA = (
    "lote int, filas bigint, invalidas bigint, con_etiqueta_desconocida bigint, "
    "notificaciones_antes_de_deteccion bigint"
)
IMPACT_TABLE = "impacto_por_brecha"
IMPACT_SCHEMA = (
    "id_brecha_seguridad bigint, usuarios_afectados bigint, expuso_dato_critico boolean"
)
REPORT = "brechas_criticas"
WEEKLY_NOTIFICATIONS_TABLE = "notificaciones_por_semana"
WEEKLY_NOTIFICATIONS_SCHEMA = (
    "semana date, nivel_categoria_sensibilidad int, filas bigint, notificaciones bigint"
)

_BREACH_ID = "id_brecha_seguridad"
_NOTIFICATION_DATE = "fecha_notificacion_usuario"


def track_batch_quality(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain ``BATCH_QUALITY_TABLE``: running data quality counts per batch of raw sheet rows."""
    is_early = f"{sheet.CONVERSION_EXPRS[_NOTIFICATION_DATE]} < {sheet.CONVERSION_EXPRS['fecha_deteccion']}"
    quality_metrics = (
        sheet.with_validation_error(rows)
        .groupBy("lote")
        .agg(
            *aliased_columns(
                filas="count(*)",
                invalidas="count(motivo)",
                con_etiqueta_desconocida=f"count_if({sheet.HAS_UNKNOWN_LABEL})",
                notificaciones_antes_de_deteccion=f"count_if(motivo IS NULL AND {is_early})",
            )
        )
    )
    return create_store_writer(
        quality_metrics,
        folder,
        "complete",
        _make_overwrite_publisher(BATCH_QUALITY_TABLE),
    )


def track_critical_breaches(
    exposures: DataFrame, model: Model, reference_date: date | None, folder: str
) -> DataStreamWriter:
    """Maintain ``REPORT``: the critical breaches in ``model``, based on the exposures seen so far.

    Streaming state tracks the users of every candidate breach, since any may become critical later.
    Each micro-batch adds its new users to the per-breach totals in ``IMPACT_TABLE``. Candidates
    depend on ``reference_date``, so a different date requires a different ``folder``.
    """
    candidates = critical.last_years_candidates(model, reference_date)
    candidate_exposures = salted_join(
        exposures, candidates, _BREACH_ID, spread_by="id_usuario"
    )
    # Emit one row per exposure to count its user, plus one to flag the breach for critical data.
    exploded_df = model.with_sensitivity(candidate_exposures, "left").selectExpr(
        "*",
        f"explode(if({IS_CRITICAL_DATA}, array(false, true), array(false))) AS critical",
    )
    keys_df = exploded_df.selectExpr(
        _BREACH_ID, "critical", "if(critical, NULL, id_usuario) AS id_usuario"
    )
    increments = deduplicate_stream(keys_df, keys_df.columns).select(
        _BREACH_ID,
        *aliased_columns(
            usuarios_afectados="bigint(NOT critical)", expuso_dato_critico="critical"
        ),
    )

    def publish_batch(store: TableStore, batch_df: DataFrame, label: str) -> None:
        combined_df = batch_df.unionByName(store.read(IMPACT_TABLE, IMPACT_SCHEMA))
        totals = combined_df.groupBy(_BREACH_ID).agg(
            *aliased_columns(
                usuarios_afectados="sum(usuarios_afectados)",
                expuso_dato_critico="bool_or(expuso_dato_critico)",
            )
        )
        (impact_part,) = store.write({IMPACT_TABLE: totals})
        critical_impact = impact_part.read(store.spark, IMPACT_SCHEMA).filter(
            "expuso_dato_critico"
        )
        report_parts = store.write({REPORT: critical.as_report(model, critical_impact)})
        store.publish(
            [impact_part, *report_parts], label, replacing=(IMPACT_TABLE, REPORT)
        )

    return create_store_writer(increments, folder, "append", publish_batch)


def track_weekly_notifications(
    exposures: DataFrame, model: Model, folder: str
) -> DataStreamWriter:
    """Count rows and distinct notifications per week and sensitivity level.

    Running totals are maintained in ``WEEKLY_NOTIFICATIONS_TABLE``.
    """
    group_keys = ["semana", "nivel_categoria_sensibilidad"]
    dedup_keys = [
        *group_keys,
        _BREACH_ID,
        "id_usuario",
        "id_tipo_dato_expuesto",
        _NOTIFICATION_DATE,
    ]
    notified_df = model.with_sensitivity(
        exposures.filter(f"{_NOTIFICATION_DATE} IS NOT NULL")
    ).selectExpr("*", f"trunc({_NOTIFICATION_DATE}, 'week') AS semana")
    row_increments = notified_df.selectExpr(
        *group_keys, "1L AS filas", "0L AS notificaciones"
    )
    increments = row_increments.union(
        deduplicate_stream(notified_df, dedup_keys).selectExpr(*group_keys, "0L", "1L")
    )

    def publish_batch(store: TableStore, batch_df: DataFrame, label: str) -> None:
        combined_df = batch_df.unionByName(
            store.read(WEEKLY_NOTIFICATIONS_TABLE, WEEKLY_NOTIFICATIONS_SCHEMA)
        )
        agg_exprs = aliased_columns(
            filas="sum(filas)", notificaciones="sum(notificaciones)"
        )
        store.replace(
            {
                WEEKLY_NOTIFICATIONS_TABLE: combined_df.groupBy(*group_keys).agg(
                    *agg_exprs
                )
            },
            label,
        )

    return create_store_writer(increments, folder, "append", publish_batch)


def _make_overwrite_publisher(table: str) -> Publisher:
    return lambda store, rows, label: store.replace({table: rows}, label)

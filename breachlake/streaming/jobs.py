"""Streaming jobs backfilled from a data folder.

Each job replays all stored rows in ``deliveries`` steps, restarts its query for every step, and
returns the stream's output table. ``output`` is the folder for that table and defaults to one under
the shared folder. A folder already used by a stream is rejected.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from breachlake import sheet
from breachlake.loading.loads import copy_model
from breachlake.model import Model
from breachlake.reports import critical
from breachlake.sources.store import TableStore
from breachlake.sources.tables import read_lines, read_sheet
from breachlake.streaming import alerts, ingest, monitors, waves
from breachlake.streaming.replay import (
    replay_batch_files,
    resolve_replay_folder,
    replay_rows,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = 2, output: str | None = None
) -> DataFrame:
    """Ingest batch files as they land: validate headers, cast rows and stage each exactly once."""
    folder = resolve_replay_folder(spark, output, "staged-files")
    job = partial(ingest.ingest_batch_files, spark, folder=folder)
    replay_batch_files(read_lines(spark, data_dir), job, deliveries)
    staged_df = TableStore(spark, folder).read(
        ingest.STAGED_ROWS_TABLE, ingest.STAGED_ROWS_SCHEMA
    )
    return staged_df.select(
        "archivo",
        "num_linea",
        *sheet.EXPOSURE_KEY,
        "costo_estimado_total",
        "fecha_notificacion_usuario",
    )


def stream_merge_into_model(
    spark: SparkSession, data_dir: str, deliveries: int = 2, output: str | None = None
) -> DataFrame:
    """Merge streamed sheet rows into a copy of the model and count additions per organization."""
    folder = resolve_replay_folder(spark, output, "streamed-model")
    initial_store = TableStore(spark, folder)
    copy_model(initial_store, data_dir)
    job = partial(ingest.merge_into_model, folder=folder)
    replay_rows(read_sheet(spark, data_dir), job, deliveries, order="id_fila")
    merged_store = TableStore(spark, folder)
    added = Model.from_store(merged_store, since=initial_store.snapshot)
    return ingest.count_additions_by_organization(Model.from_store(merged_store), added)


def stream_distinct_exposures(
    spark: SparkSession, data_dir: str, deliveries: int = 2, output: str | None = None
) -> DataFrame:
    """Deduplicate a stream of sheet rows, emitting each exposure exactly once."""
    folder = resolve_replay_folder(spark, output, "distinct-exposures")
    job = partial(ingest.emit_distinct_exposures, folder=folder)
    replay_rows(read_sheet(spark, data_dir), job, deliveries)
    store = TableStore(spark, folder)
    return store.read(ingest.DISTINCT_EXPOSURES_TABLE, ingest.DISTINCT_EXPOSURES_SCHEMA)


def stream_batch_quality(
    spark: SparkSession, data_dir: str, deliveries: int = 2, output: str | None = None
) -> DataFrame:
    """Count each batch's invalid rows, unknown labels and early notifications as rows arrive."""
    folder = resolve_replay_folder(spark, output, "batch-quality")
    job = partial(monitors.track_batch_quality, folder=folder)
    replay_rows(read_sheet(spark, data_dir), job, deliveries)
    return TableStore(spark, folder).read(
        monitors.BATCH_QUALITY_TABLE, monitors.BATCH_QUALITY_SCHEMA
    )


def stream_repeat_victim_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2, output: str | None = None
) -> DataFrame:
    """Alert once when a new row exposes critical data of a user affected by other breaches."""
    folder = resolve_replay_folder(spark, output, "victim-alerts")
    model = Model.from_folder(spark, data_dir)
    job = partial(alerts.raise_repeat_victim_alerts, model=model, folder=folder)
    replay_rows(read_sheet(spark, data_dir), job, deliveries)
    return TableStore(spark, folder).read(alerts.ALERTS_TABLE, alerts.ALERTS_SCHEMA)


def stream_critical_breaches(
    spark: SparkSession,
    data_dir: str,
    reference_date: date | None = None,
    deliveries: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the critical breaches report as exposures arrive."""
    folder = resolve_replay_folder(spark, output, "streamed-report")
    model = Model.from_folder(spark, data_dir)
    job = partial(
        monitors.track_critical_breaches,
        model=model,
        reference_date=reference_date,
        folder=folder,
    )
    replay_rows(model.exposures, job, deliveries)
    return critical.ranked(
        TableStore(spark, folder).read(monitors.REPORT, critical.REPORT_SCHEMA)
    )


def stream_weekly_notifications(
    spark: SparkSession, data_dir: str, deliveries: int = 2, output: str | None = None
) -> DataFrame:
    """Count streamed notifications per week and sensitivity level, including late data."""
    folder = resolve_replay_folder(spark, output, "weekly-notifications")
    model = Model.from_folder(spark, data_dir)
    job = partial(monitors.track_weekly_notifications, model=model, folder=folder)
    replay_rows(model.exposures, job, deliveries)
    return TableStore(spark, folder).read(
        monitors.WEEKLY_NOTIFICATIONS_TABLE, monitors.WEEKLY_NOTIFICATIONS_SCHEMA
    )


def stream_notification_waves(
    spark: SparkSession,
    data_dir: str,
    gap_days: int = 7,
    deliveries: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each breach's notifications into waves, merging waves that a late row connects."""
    folder = resolve_replay_folder(spark, output, "notification-waves")
    job = partial(waves.track_notification_waves, gap_days=gap_days, folder=folder)
    replay_rows(Model.from_folder(spark, data_dir).exposures, job, deliveries)
    return waves.read_current_waves(TableStore(spark, folder))

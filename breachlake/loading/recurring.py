"""Recurring incremental load: merge in place, refresh statistics and run both reports."""

from datetime import date

from pyspark.sql import DataFrame

from breachlake.loading import loads
from breachlake.model import Model
from breachlake.operators.frames import create_literal_df
from breachlake.operators.joins import prefilter_by_hash
from breachlake.plans.statistics import analyze_store
from breachlake.reports.critical import critical_breaches
from breachlake.reports.history import user_history
from breachlake.schema import EXPOSURE, USER
from breachlake.session import run_concurrently
from breachlake.sources.store import TableStore

SUMMARY_SCHEMA = (
    "lote int, filas_modelo bigint, exposiciones bigint, id_usuario_maximo bigint, "
    "brechas_criticas bigint, usuarios_afectados bigint, codigo_usuario string, "
    "filas_historial bigint"
)


def load_and_summarize(
    store: TableStore,
    raw_df: DataFrame,
    delivery: str,
    database: str,
    reference_date: date | None,
) -> DataFrame:
    """Merge each pending batch and return one row per batch summarizing the resulting model.

    Row counts come from statistics computed on the tables in place. The critical breach report uses
    ``reference_date``. The history is for the lowest user code that gained exposures in the batch.
    """
    summaries = []
    for batch_number in loads.list_batch_numbers(raw_df):
        label = loads.format_batch_label(delivery, batch_number)
        previous_snapshot = store.snapshot
        if not store.has_finished(label):
            loads.merge_sheet(store, raw_df.filter(f"lote = {batch_number}"), label)
            increment = Model.from_store(store, since=previous_snapshot)
            summaries.append(
                (
                    batch_number,
                    *_summarize_model(store, increment, database, reference_date),
                )
            )
    return create_literal_df(store.spark, SUMMARY_SCHEMA, summaries)


def _summarize_model(
    store: TableStore, increment: Model, database: str, reference_date: date | None
) -> list:
    model = Model.from_store(store)

    def summarize_table_stats() -> tuple:
        column_stats = {
            row[:2]: row for row in analyze_store(store, database).collect()
        }
        row_counts = {row.tabla: row.filas for row in column_stats.values()}
        max_user_id = column_stats[USER.name, USER.id].maximo
        return (
            sum(row_counts.values()),
            row_counts[EXPOSURE.name],
            max_user_id and int(max_user_id),
        )

    def summarize_critical_breaches() -> tuple:
        breaches = critical_breaches(model, reference_date)
        return breaches.selectExpr(
            "count(*)", "nvl(sum(usuarios_afectados), 0)"
        ).first()

    def summarize_user_history() -> tuple:
        users = prefilter_by_hash(model.users, increment.exposures, [USER.id])
        exposed_users = users.join(increment.exposures, USER.id, "semi")
        (user_code,) = exposed_users.selectExpr("min(codigo_usuario)").first()
        return user_code, user_history(model, user_code).count()

    return [
        value
        for result in run_concurrently(
            store.spark,
            [
                summarize_table_stats,
                summarize_critical_breaches,
                summarize_user_history,
            ],
        )
        for value in result
    ]

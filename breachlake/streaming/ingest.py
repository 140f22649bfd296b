"""Streaming ingestion of batch files into staging and of sheet rows into the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from breachlake import sheet
from breachlake.functions.expressions import aliased_columns
from breachlake.loading import staging
from breachlake.loading.loads import (
    QUARANTINE,
    REJECTED_FILES,
    merge_sheet,
    merge_staged,
)
from breachlake.model import Model
from breachlake.operators.frames import union_all
from breachlake.scratch import Scratch
from breachlake.sources.batch_files import stream_text
from breachlake.sources.store import TableStore
from breachlake.streaming.sinks import deduplicate_stream, create_store_writer

STAGED_ROWS_TABLE = "filas_preparadas"
STAGED_ROWS_SCHEMA = f"archivo string, num_linea bigint, {sheet.TYPED_SCHEMA}"

DISTINCT_EXPOSURES_TABLE = "exposiciones_distintas"
DISTINCT_EXPOSURES_SCHEMA = ", ".join(
    f"{column} string" for column in sheet.EXPOSURE_KEY
)


def ingest_batch_files(
    spark: SparkSession, landing: str, folder: str
) -> DataStreamWriter:
    """Cast the valid rows of incoming batch files and append them to ``STAGED_ROWS_TABLE``.

    Invalid lines are quarantined and files with an invalid header are recorded as rejected;
    neither stops the stream. Files must be moved into ``landing`` atomically.
    """

    def publish_batch(store: TableStore, batch_df: DataFrame, label: str) -> None:
        with Scratch(spark) as scratch:
            validated_df, rejected_files = staging.stage_text(
                batch_df, landing, scratch
            )
            valid_df = validated_df.filter("motivo IS NULL").select(
                "archivo", "num_linea", *sheet.COLUMNS
            )
            tables = {
                STAGED_ROWS_TABLE: sheet.cast_columns(valid_df),
                QUARANTINE: validated_df.filter("motivo IS NOT NULL"),
                REJECTED_FILES: rejected_files,
            }
            store.append(tables, label)

    return create_store_writer(
        stream_text(spark, landing), folder, "append", publish_batch
    )


def watch_folder(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    files_per_load: int = 1000,
    poll_seconds: int = 60,
    once: bool = False,
) -> DataFrame:
    """Load batch files into the model in ``model_folder`` as they land in ``input_folder``.

    Each file is loaded exactly once, even across restarts, and must be moved in atomically. Runs
    until stopped; with ``once``, loads only the available files and returns table row counts.
    """

    def publish_batch(store: TableStore, batch_df: DataFrame, label: str) -> None:
        with Scratch(spark) as scratch:
            merge_staged(
                store,
                staging.stage_text(batch_df, input_folder, scratch),
                scratch,
                label,
            )

    text_stream = stream_text(spark, input_folder, files_per_load)
    trigger = (
        {"availableNow": True}
        if once
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        create_store_writer(text_stream, model_folder, "append", publish_batch)
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    return Model.from_store(TableStore(spark, model_folder)).row_counts()


def merge_into_model(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Merge each micro-batch of raw sheet rows into the model stored in ``folder``."""
    return create_store_writer(rows, folder, "append", merge_sheet)


def emit_distinct_exposures(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Append the distinct (breach, user, data type) keys of valid rows, with no watermark."""

    def publish_batch(store: TableStore, batch_df: DataFrame, label: str) -> None:
        store.append({DISTINCT_EXPOSURES_TABLE: batch_df}, label)

    new_keys = deduplicate_stream(rows.filter(sheet.IS_VALID), sheet.EXPOSURE_KEY)
    return create_store_writer(new_keys, folder, "append", publish_batch)


def count_additions_by_organization(merged: Model, added: Model) -> DataFrame:
    """Count the rows in ``added`` per organization in ``merged``, and flag new organizations."""
    tables = {
        "brechas": added.breaches,
        "usuarios": added.users,
        "exposiciones": added.exposures,
    }
    added_rows = union_all(
        table.selectExpr("id_organizacion", f"1 AS {name}")
        for name, table in {"itself": added.organizations, **tables}.items()
    )
    counts = added_rows.groupBy("id_organizacion").agg(
        *aliased_columns(
            nueva="count(itself) > 0", **{name: f"count({name})" for name in tables}
        )
    )
    return (
        merged.organizations.join(counts, "id_organizacion", "left")
        .select("nombre_organizacion", "nueva", *tables)
        .fillna({"nueva": False, **dict.fromkeys(tables, 0)})
    )

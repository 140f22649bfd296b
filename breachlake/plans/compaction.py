"""Compaction of the small files that merges leave in the model's tables."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from breachlake.functions.expressions import aliased_columns
from breachlake.model import Model
from breachlake.operators.frames import create_literal_df
from breachlake.operators.joins import estimate_size_bytes
from breachlake.operators.skew import group_by_high_cardinality_key
from breachlake.plans.layouts import BY_USER, arranged
from breachlake.schema import EXPOSURE, KEYED_TABLES, TABLES, Table
from breachlake.session import run_concurrently
from breachlake.sources.store import Snapshot, TableStore

TARGET_FILE_BYTES = 128 * 2**20

AUDIT_SCHEMA = (
    "tabla string, filas_antes bigint, filas_despues bigint, filas_cambiadas bigint, "
    "suma_ids decimal(38,0), archivos_antes bigint, archivos_despues bigint"
)


def compact_store(
    spark: SparkSession, model_folder: str, layout: str = BY_USER
) -> DataFrame:
    """Compact and audit a store's tables, writing the exposures in the given ``layout``."""
    store = TableStore(spark, model_folder)
    if not store.snapshot.version:
        raise FileNotFoundError(f"no model has been loaded into {model_folder}")
    return compact(Model.from_store(store), store, layout)


def compact(model: Model, store: TableStore, layout: str) -> DataFrame:
    """Replace the store's tables with ``model``, using as few files as the target size allows.

    The new files are read back and compared with the model, including duplicates and nulls, and
    are published only if no row was lost or added. Returns one audit row per table.
    """

    def estimate_file_count(table: Table) -> int:
        return ceil(estimate_size_bytes(model[table]) / TARGET_FILE_BYTES) or 1

    tables = {
        table.name: model[table]
        .repartition(estimate_file_count(table), table.id)
        .sortWithinPartitions(table.id)
        for table in KEYED_TABLES
    }
    tables[EXPOSURE.name] = arranged(model, layout, estimate_file_count(EXPOSURE))
    parts = store.write(tables)
    compacted = Model.from_snapshot(store.spark, Snapshot(parts=parts))
    audits = run_concurrently(
        store.spark,
        [partial(_audit_compacted_table, t, model, compacted) for t in TABLES],
    )
    store.publish(parts, replacing=tables)
    return create_literal_df(store.spark, AUDIT_SCHEMA, audits)


def _audit_compacted_table(table: Table, before: Model, after: Model) -> tuple:
    """Return an ``AUDIT_SCHEMA`` row, or raise if compaction changed the table's rows."""
    old, new = before[table], after[table]
    id_exprs = (
        f"CAST(nvl({c}, 0) AS decimal(20, 0))"
        for c in table.columns
        if c.startswith("id_")
    )
    combined = old.selectExpr(*table.columns, "false AS is_new").union(
        new.selectExpr(*table.columns, "true")
    )
    totals = (
        group_by_high_cardinality_key(combined, table.columns)
        .agg(*aliased_columns(antes="count_if(NOT is_new)", despues="count_if(is_new)"))
        .selectExpr(
            "nvl(sum(antes), 0)",
            "nvl(sum(despues), 0)",
            "nvl(sum(abs(antes - despues)), 0) AS changed",
            f"nvl(sum(despues * ({' + '.join(id_exprs)})), 0)",
        )
        .first()
    )
    if totals.changed:
        raise RuntimeError(
            f"compacting would change {totals.changed} rows of {table.name}"
        )
    return table.name, *totals, len(old.inputFiles()), len(new.inputFiles())

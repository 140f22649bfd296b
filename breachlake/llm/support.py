"""Shared helpers for corpus operators: code distribution, UDFs, lookup tables and sampling."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from breachlake.filesystem import Location
from breachlake.operators.joins import get_broadcast_threshold
from breachlake.scratch import Scratch

MAX_BROADCAST_ROWS = 250_000

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers that do not have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{Scratch(spark).new_path()}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.absolute())
    _contexts_with_library.add(spark.sparkContext)


def apply_batched_udf(
    func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` row by row, transferring the data in Arrow batches."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*arrays)]
        return pa.array(results, arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every pushed-down filter.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(*columns)


def to_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def materialize_lookup(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize a lookup table of a few bounded-width columns for joining to a larger table.

    Tables with at most ``MAX_BROADCAST_ROWS`` rows are broadcast unless the session disables
    broadcast joins. Larger tables use a shuffle join, where Spark can split skewed partitions
    because both sides are plain scans.
    """
    lookup = scratch.materialize(df)
    can_broadcast = (
        get_broadcast_threshold(df.sparkSession) >= 0
        and lookup.count() <= MAX_BROADCAST_ROWS
    )
    return lookup.hint("broadcast") if can_broadcast else lookup


def hash_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of ``keys``.

    Rows are prefiltered by hash, so the sort stays small regardless of the input size.
    """
    fraction = min((2 * limit + 100) / max(df.count(), 1), 1)
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return (
        df.where(xxhash64(*keys) <= max_hash)
        .orderBy(xxhash64(*keys), *keys)
        .limit(limit)
    )


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

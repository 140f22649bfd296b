"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from breachlake.functions.expressions import aliased_columns

COPIES_PER_CHUNK = 100_000


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from metadata rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key.

    Uses an aggregate instead of a window to reduce hot keys to one row per task before the shuffle.
    """
    value_cols = ", ".join(column for column in df.columns if column not in key_cols)
    first_df = df.groupBy(*key_cols).agg(
        *aliased_columns(primera=f"min_by(struct({value_cols}), {order_by})")
    )
    return first_df.select(*key_cols, "primera.*")


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks in chunks."""
    return (
        df.where(f"{count_col} > 0")
        .selectExpr("*", f"explode(sequence(0L, {count_col} - 1, {chunk})) AS emitted")
        .repartition(get_shuffle_partitions(df.sparkSession))
        .selectExpr(
            "*", f"explode(sequence(1L, least({count_col} - emitted, {chunk}))) AS copy"
        )
        .drop(count_col, "emitted", "copy")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

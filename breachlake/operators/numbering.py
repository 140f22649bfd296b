"""Consecutive row numbering for groups of any size."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from breachlake.functions.expressions import aliased_columns
from breachlake.operators.frames import create_literal_df
from breachlake.operators.skew import split_by_hot_keys
from breachlake.scratch import Scratch

# monotonically_increasing_id() stores the row index in its low bits and the partition id above them.
_ROW_BITS = 33


def partition_row_index_sql(monotonic_id: str) -> str:
    """Return SQL that extracts the zero-based row index within a partition from ``monotonic_id``."""
    return f"({monotonic_id} & {2**_ROW_BITS - 1})"


@dataclass(frozen=True)
class Positions:
    """Sorted rows with a zero-based ``ordinal``, and the size of each group in sort order."""

    rows: DataFrame
    sizes: Counter[tuple]

    @property
    def starts(self) -> dict[tuple, int]:
        """The position of each group's first row."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))


def assign_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: Scratch,
) -> Positions:
    """Sort by ``group_cols``, then by ``order_by``, and number the rows consecutively.

    ``group_cols`` must have low cardinality. Each range partition numbers its own rows, and only
    row counts are collected to compute the partition offsets. The sorted rows are materialized
    first, because range boundaries are sampled and would change if a lost partition were recomputed.
    """
    sorted_df = scratch.materialize(
        df.orderBy(*group_cols, *order_by).selectExpr(
            "*", "monotonically_increasing_id() AS place"
        )
    )
    partition_id_sql = f"CAST(shiftright(place, {_ROW_BITS}) AS int)"
    counts_df = sorted_df.groupBy(
        *group_cols, *aliased_columns(part=partition_id_sql)
    ).agg(*aliased_columns(size="count(*)", start="min(place)"))

    group_sizes = Counter()
    partition_sizes = Counter()
    for row in sorted(counts_df.collect(), key=lambda row: row.start):
        group_sizes[row[: len(group_cols)]] += row.size
        partition_sizes[row.part] += row.size
    preceding_sizes = (
        partition_sizes[index] for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = f"from_json('{json.dumps(list(accumulate(preceding_sizes, initial=0)))}', 'array<bigint>')"
    position_sql = (
        f"get({offsets_sql}, {partition_id_sql}) + {partition_row_index_sql('place')}"
    )
    return Positions(
        sorted_df.selectExpr("*", f"{position_sql} AS ordinal").drop("place"),
        group_sizes,
    )


def add_row_number_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_col: str,
    hot_keys: list,
) -> DataFrame:
    """Add ``output_col``, a one-based row number within each ``key``.

    Regular keys use a window function. ``hot_keys`` are range-partitioned across tasks instead.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    if not hot_keys:
        return df.withColumn(output_col, row_number)

    scratch = Scratch(df.sparkSession)
    # A materialized tie-breaker lets the sort split any number of equal rows across partitions.
    materialized_df = scratch.materialize(
        df.withColumn("tie_breaker", monotonically_increasing_id())
    )
    regular_df, hot_df = split_by_hot_keys(materialized_df, key, hot_keys)
    positions = assign_positions(hot_df, [key], [*order_by, "tie_breaker"], scratch)
    offsets_df = create_literal_df(
        df.sparkSession,
        f"{key} {df.schema[key].dataType.simpleString()}, start bigint",
        [(*group, start) for group, start in positions.starts.items()],
    )
    numbered_df = positions.rows.join(offsets_df.hint("broadcast"), key).selectExpr(
        *df.columns, f"ordinal - start + 1 AS {output_col}"
    )
    return (
        regular_df.drop("tie_breaker")
        .withColumn(output_col, row_number)
        .unionByName(numbered_df)
    )

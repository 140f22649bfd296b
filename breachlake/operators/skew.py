"""Hot key detection and skew-aware joins, aggregations and repartitioning."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from breachlake.functions.expressions import aliased_columns
from breachlake.operators.frames import get_shuffle_partitions

HOT_ROWS = 100_000

ROWS_PER_TASK = 400_000

# Expected number of sampled rows for a key with HOT_ROWS rows.
_SAMPLE_HITS = 100


def detect_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key`` with too many rows for one task, estimated from a sample.

    The result is capped at the number of shuffle partitions; any key excluded by the cap is no
    larger than an average partition. Hot keys only affect the execution plan, never query results.
    """
    fraction = min(1.0, _SAMPLE_HITS / HOT_ROWS)
    counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_counts = counts.filter(f"count >= {fraction * HOT_ROWS}").orderBy(desc("count"))
    return [
        row[key] for row in hot_counts.take(get_shuffle_partitions(rows.sparkSession))
    ]


def split_by_hot_keys(
    rows: DataFrame, key: str, hot_keys: list
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with regular or null keys and those with ``hot_keys``."""
    is_hot = col(key).isin(hot_keys)
    return rows.filter(~is_hot | col(key).isNull()), rows.filter(is_hot)


def estimate_task_count(rows: DataFrame) -> int | None:
    """Return the task count for ``ROWS_PER_TASK`` rows each, or None if one per core is enough.

    Spark sizes tasks by compressed shuffle bytes. A row of ids takes ten bytes in a shuffle but
    hundreds across a chain of hash tables and sorts, so row count is a better measure.
    """
    num_tasks = ceil(rows.count() / ROWS_PER_TASK)
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_unless_skewed(
    rows: DataFrame, key: str, hot_keys: list, num_tasks: int | None = None
) -> DataFrame:
    """Repartition by ``key`` so that later aggregations and joins on it share a single shuffle.

    If there are ``hot_keys``, return the input unchanged so that each step partially aggregates
    before its own shuffle. If ``num_tasks`` is omitted, Spark chooses the partition count.
    """
    if hot_keys:
        return rows
    return rows.repartition(num_tasks, key) if num_tasks else rows.repartition(key)


def group_by_high_cardinality_key(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by a ``key`` that may have nearly as many distinct values as there are rows.

    Partial aggregation would only copy each input split into a hash table, so large inputs are
    first repartitioned into evenly sized tasks. Repartitioning is skipped if there are hot keys.
    """
    # Spark shares the cores among the branches of a union, so it may give this one a single task.
    num_tasks = ceil(rows.count() / ROWS_PER_TASK)
    if num_tasks > 1 and not detect_hot_keys(
        rows.select(xxhash64(*key).alias("key_hash")), "key_hash"
    ):
        rows = rows.repartition(
            max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *key
        )
    return rows.groupBy(*key)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot_keys: list,
    spread_by: str,
    num_tasks: int,
) -> DataFrame:
    """Run an inner or left join with ``rows`` balanced across at least ``num_tasks`` tasks.

    Rows with ``hot_keys`` are salted by ``spread_by``, and their lookup rows are replicated per salt.
    """
    if not hot_keys:
        return rows.repartition(num_tasks, key).join(lookup, key, how)
    num_salts = when(col(key).isin(hot_keys), num_tasks).otherwise(1)
    salted = rows.withColumn("salt", pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.repartition(num_tasks, key, "salt")
        .join(replicated, [key, "salt"], how)
        .drop("salt")
    )


def with_group_aggregates(
    rows: DataFrame, key: str, hot_keys: list, **aggregates: str
) -> DataFrame:
    """Add aggregates over all rows with the same ``key``.

    Regular keys use a window. The few ``hot_keys`` are aggregated to one row per key and joined
    back with a broadcast, which avoids shuffling their rows.
    """
    regular_rows, hot_rows = split_by_hot_keys(rows, key, hot_keys)
    window_exprs = {
        name: f"{sql} OVER (PARTITION BY {key})" for name, sql in aggregates.items()
    }
    result = regular_rows.select("*", *aliased_columns(**window_exprs))
    if not hot_keys:
        return result
    hot_aggregates = hot_rows.groupBy(key).agg(*aliased_columns(**aggregates))
    return result.unionByName(hot_rows.join(hot_aggregates.hint("broadcast"), key))

"""Join helpers. Inputs that grow with the data are broadcast only within the session's threshold."""

from collections.abc import Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from breachlake.functions.expressions import aliased_columns
from breachlake.operators.frames import get_shuffle_partitions
from breachlake.scratch import Scratch, materialize

MAX_PUSHDOWN_KEYS = 1000
MAX_PUSHDOWN_RANGES = 256

# There are at most 2**SHORT_HASH_BITS distinct short hashes, regardless of key cardinality.
SHORT_HASH_BITS = 22

# The largest expected fraction of rows for a single key.
HOT_KEY_FRACTION = 1 / 3

# Salts are hash-partitioned, so too few would be distributed unevenly.
_MIN_SALTS = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark will plan to broadcast ``df`` in a join."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def prepare_lookup(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Prepare a filtered or aggregated DataFrame for a join with a much larger table.

    It is materialized unless it is known to be small. Spark can then choose a broadcast from its
    actual size before shuffling the large side, or else apply skew join optimization, which is not
    possible directly above an aggregation.
    """
    return df if is_broadcastable(df) else materialize(df, scratch)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value occurs in ``keys_df``.

    Small key sets become a predicate that is pushed down to Parquet; larger ones use a semi join.
    """
    key_values_df = keys_df.select(column)
    key_rows = key_values_df.take(MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        return df.join(prepare_lookup(key_values_df.distinct()), column, "semi")
    return df.filter(col(column).isin(list({row[0] for row in key_rows})))


def short_hash_sql(*columns: str) -> str:
    """Return SQL for a truncated hash of ``columns`` with few enough values to broadcast."""
    return f"(hash({', '.join(columns)}) >> {32 - SHORT_HASH_BITS})"


def prefilter_by_hash(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``columns`` may occur in ``keys_df``, without shuffling ``df``.

    Hash collisions cause some false positives. Follow this with an exact join, which then shuffles
    little more than the matching rows.
    """
    hashes_df = (
        keys_df.select(*aliased_columns(short_hash=short_hash_sql(*columns)))
        .distinct()
        .hint("broadcast")
    )
    return df.join(hashes_df, expr(f"{short_hash_sql(*columns)} = short_hash"), "semi")


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter the integer ``column`` to a bounded number of ranges that cover all of ``keys_df``.

    Parquet skips the pages outside those ranges, which is most of a table sorted by ``column``.
    """
    min_key, max_key = keys_df.selectExpr(f"min({column})", f"max({column})").first()
    if min_key is None:
        return df.limit(0)
    bucket_width = (max_key - min_key) // MAX_PUSHDOWN_RANGES + 1
    bounds_df = keys_df.groupBy(expr(f"{column} DIV {bucket_width}L")).agg(
        F.min(column), F.max(column)
    )
    ranges = sorted(row[1:] for row in bounds_df.dropna().collect())
    # Ignore small gaps: they prune very little data and add a check for every row.
    gap_threshold = bucket_width // 2 + 1
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(ranges)
        if start - end > gap_threshold
    ]
    return df.filter(
        f"{column} >= {min_key}L AND {column} <= {max_key}L AND {_outside_gaps_sql(column, gaps)}"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join with key salting, for streaming queries, where Spark does not handle join skew.

    A lookup too large to broadcast is replicated once per salt, and ``spread_by`` determines each
    row's salt. There are enough salts to spread a key with ``HOT_KEY_FRACTION`` of the rows over
    the same fraction of the tasks.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df.hint("broadcast"), join_key)
    num_salts = max(
        ceil(HOT_KEY_FRACTION * get_shuffle_partitions(df.sparkSession)), _MIN_SALTS
    )
    salted_df = df.selectExpr("*", f"pmod(hash({spread_by}), {num_salts}) AS salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")


def _outside_gaps_sql(column: str, gaps: Sequence[tuple[int, int]]) -> str:
    """Return a binary search predicate on ``column`` excluding the sorted open intervals ``gaps``."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    end, start = gaps[middle]
    left_sql = _outside_gaps_sql(column, gaps[:middle])
    right_sql = _outside_gaps_sql(column, gaps[middle + 1 :])
    return (
        f"({column} <= {end}L AND {left_sql} OR {column} >= {start}L AND {right_sql})"
    )

"""An exact set similarity join by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.operators.joins import prepare_lookup
from breachlake.operators.skew import repartition_unless_skewed, with_group_aggregates
from breachlake.scratch import Scratch

_TIERS_PER_RARITY = 256


def find_similar_sets(
    members_df: DataFrame,
    threshold: Fraction,
    hot_members: list,
    scratch: Scratch,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return all set pairs (``a``, ``b``) whose Jaccard ``similarity`` is at least ``threshold``.

    ``members_df`` has the columns ``set_id`` and ``member``. With members ordered by ascending
    frequency, the prefixes of two similar sets must intersect, so only prefixes are joined. Very
    frequent members sort last, which keeps them from generating candidate pairs. The ``overlap`` is
    then counted over all members for the pairs that can still reach the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tiered_df = scratch.materialize(
        _assign_rarity_tiers(members_df, hot_members, num_partitions)
    )
    cutoffs_df = prepare_lookup(_compute_prefix_cutoffs(tiered_df, threshold), scratch)
    shared_df = scratch.materialize(
        tiered_df.filter("is_shared").join(cutoffs_df, "set_id")
    )

    # In each pair, b is the smaller set, so it can use the shorter prefix.
    long_prefix_df = shared_df.filter("tier <= long_cut.tier").selectExpr(
        "member", "set_id AS a", "size AS size_a", "long_cut AS cut_a"
    )
    short_prefix_df = shared_df.filter("tier <= short_cut.tier").selectExpr(
        "member", "set_id AS b", "size AS size_b", "short_cut AS cut_b"
    )

    def meets_threshold_sql(overlap: str) -> str:
        union_size = f"(size_a + size_b - {overlap})"
        return f"{overlap} * {threshold.denominator}BD >= {union_size} * {threshold.numerator}BD"

    pair_cols = ["a", "b", "size_a", "size_b"]
    suffix_size = "if(cut_a.tier <= cut_b.tier, cut_a.beyond, cut_b.beyond)"
    candidates_df = (
        long_prefix_df.join(short_prefix_df, "member")
        .filter(
            f"(size_a > size_b OR size_a = size_b AND a > b) AND {meets_threshold_sql('size_b')}"
        )
        .groupBy(*pair_cols)
        .agg(*aliased_columns(at_most=f"count(*) + max({suffix_size})"))
        .filter(meets_threshold_sql("at_most"))
    )
    all_members_df = shared_df.select("set_id", "member")
    return (
        candidates_df.join(all_members_df.toDF("b", "member"), "b")
        .join(all_members_df.toDF("a", "member"), ["a", "member"])
        .groupBy(*pair_cols)
        .agg(*aliased_columns(overlap="count(*)"))
        .filter(meets_threshold_sql("overlap"))
        .selectExpr(
            "a", "b", "overlap", "overlap / (size_a + size_b - overlap) AS similarity"
        )
    )


def _assign_rarity_tiers(
    members_df: DataFrame, hot_members: list, num_partitions: int | None
) -> DataFrame:
    """Deduplicate set members and add ``tier`` (lower for rarer members) and ``is_shared``."""
    distinct_df = repartition_unless_skewed(
        members_df, "member", hot_members, num_partitions
    ).distinct()
    frequency_bucket = "floor(4 * log2(holders))"
    return with_group_aggregates(
        distinct_df, "member", hot_members, holders="count(*)"
    ).selectExpr(
        "set_id",
        "member",
        "holders > 1 AS is_shared",
        f"{frequency_bucket} * {_TIERS_PER_RARITY} + pmod(hash(member), {_TIERS_PER_RARITY}) AS tier",
    )


def _compute_prefix_cutoffs(tiered_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's ``size`` and its long and short prefix cutoffs.

    A cutoff holds the last ``tier`` in the prefix and the suffix size (``beyond``). A tier is in
    the prefix if it and the later tiers could still supply the required overlap. There are few
    tiers, so the window is small regardless of set size. Cutting at tier boundaries can only
    lengthen the prefix, which keeps the join exact.
    """

    def cutoff_sql(min_overlap_ratio: Fraction) -> str:
        in_prefix = f"(beyond + members) * {min_overlap_ratio.denominator}BD >= size * {min_overlap_ratio.numerator}BD"
        prefix_filter = f"FILTER (WHERE {in_prefix})"
        return f"named_struct('tier', max(tier) {prefix_filter}, 'beyond', min(beyond) {prefix_filter})"

    return (
        tiered_df.groupBy("set_id", "tier")
        .agg(*aliased_columns(members="count(*)"))
        .selectExpr(
            "*",
            "sum(members) OVER (PARTITION BY set_id ORDER BY tier DESC) - members AS beyond",
            "sum(members) OVER (PARTITION BY set_id) AS size",
        )
        .groupBy("set_id", "size")
        .agg(
            *aliased_columns(
                long_cut=cutoff_sql(threshold),
                short_cut=cutoff_sql(2 * threshold / (1 + threshold)),
            )
        )
    )

"""Exact Jaccard self-join with separate strategies for small and large sets.

Based on the size-aware join of Deng, Tao and Li (SIGMOD 2018). With members sorted by ascending
frequency, the first few common members of two similar sets fall within a short prefix. Small sets
enumerate fixed-size subsets of their prefix and are compared only with sets that share a subset.
Large sets would have too many subsets, so they scan the inverted lists of their prefix members
instead. The size boundary is chosen to minimize the estimated total cost.

The join returns enough edges to preserve the connected components of the similarity graph, rather
than every similar pair, so n near-duplicates need about n comparisons.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from breachlake.functions.expressions import column_map, aliased_columns
from breachlake.llm.support import materialize_lookup
from breachlake.scratch import Scratch

# Approximate cost of shuffling one posting, relative to scanning one inverted list entry.
POSTING_COST = 16

# Longer inverted lists are split into slices of about this size and scanned by separate tasks.
LIST_SLICE = 2048

_BITMAP_WORDS = 4


@dataclass(frozen=True)
class SizeAwareJoin:
    """Self-join that links sets with a Jaccard similarity of at least ``threshold``.

    Sets with up to ``boundary`` members enumerate subsets of ``subset_size``. If omitted, the
    boundary is chosen by estimated cost. It affects performance but not the connected components.
    """

    threshold: Fraction
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.subset_size < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and subsets must not be empty"
            )

    def spanning_links(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return edges ``(a, b)`` that span each connected component of the similarity graph.

        ``sets`` must have a unique ``set_id``, a ``size`` and that many distinct bigint
        ``members``. Each set is first compared with the candidate that has the most common prefix,
        which groups near-duplicates into star clusters. Candidate pairs from different clusters
        are then compared.
        """
        prefixes = scratch.materialize(self.prefixes(sets, scratch))
        boundary = (
            self.cheapest_boundary(prefixes) if self.boundary is None else self.boundary
        )
        candidates = _find_common_prefix_candidates(
            self._postings(prefixes, boundary), scratch
        )
        star_edges = scratch.materialize(self._verified(candidates, sets))
        clustered = scratch.materialize(
            prefixes.join(
                star_edges.toDF("set_id", "star"), "set_id", "left"
            ).withColumns(column_map(star="coalesce(star, set_id)"))
        )
        cross_cluster_pairs = self._pairs_across_stars(
            self._postings(clustered, boundary), scratch
        )
        return star_edges.union(
            scratch.materialize(self._verified(cross_cluster_pairs, sets))
        )

    def needed_overlap(self, size: str) -> str:
        """Build SQL for the minimum overlap between a set of ``size`` and any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"(({size} * {numerator}L + {denominator - 1}) DIV {denominator})"

    def prefixes(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Compute each set's prefix of rarest shared members, dropping sets with too few to match.

        ``shared`` counts the members that also occur in another set, ``list_entries`` is the total
        length of the inverted lists for ``prefix``, and the ``bits`` columns form a parity bitmap
        of the shared members.
        """
        members = sets.selectExpr("set_id", "size", "explode(members) AS member")
        member_counts = (
            members.groupBy("member")
            .agg(*aliased_columns(holders="count(*)"))
            .filter("holders > 1")
        )
        bitmap_aggs = {
            f"bits{word}": f"bit_xor(if(pmod(shiftright(member, 6), {_BITMAP_WORDS}) = {word}, "
            "shiftleft(1L, CAST(member & 63 AS int)), 0L))"
            for word in range(_BITMAP_WORDS)
        }
        overlap_slack = f"shared - {self.needed_overlap('size')}"
        return (
            members.join(materialize_lookup(member_counts, scratch), "member")
            .repartition("set_id")
            .groupBy("set_id", "size")
            .agg(
                *aliased_columns(
                    shared="count(*)",
                    ranked="collect_list(struct(holders, member))",
                    **bitmap_aggs,
                )
            )
            .filter(f"{overlap_slack} >= 0")
            .withColumns(
                column_map(
                    ranked=f"slice(sort_array(ranked), 1, {overlap_slack} + {self.subset_size})"
                )
            )
            .withColumns(
                column_map(
                    prefix="ranked.member",
                    list_entries="aggregate(ranked.holders, 0L, (total, n) -> total + n)",
                )
            )
            .drop("ranked")
        )

    def cheapest_boundary(self, prefixes: DataFrame) -> int:
        """Return the size boundary at which subset enumeration saves the most over list scans.

        Enumeration only helps when subsets are rarer than their members, which does not hold for
        near-duplicates. Subset frequencies are therefore estimated from contiguous subsets of each
        prefix. Costs are summed over all sets in logarithmic size buckets, eight per doubling.
        """
        subset_size = self.subset_size
        num_subsets = " * ".join(
            f"((size(prefix) - {k}) / {k + 1})" for k in range(subset_size)
        )
        num_windows = f"(size(prefix) - {subset_size - 1})"
        window_costs = prefixes.filter(f"{num_windows} > 0").selectExpr(
            "*",
            "floor(8 * log2(size)) AS size_class",
            f"(list_entries + {POSTING_COST} * size(prefix)) / {num_windows} AS list_cost",
            f"{num_subsets} / {num_windows} AS subsets",
            f"explode(sequence(1, {num_windows})) AS first",
        )
        saving_sql = f"sum(list_cost) - sum(subsets) * ({POSTING_COST} + count(*))"
        buckets = sorted(
            window_costs.groupBy(
                "size_class", expr(f"xxhash64(slice(prefix, first, {subset_size}))")
            )
            .agg(*aliased_columns(largest="max(size)", saving=saving_sql))
            .groupBy("size_class")
            .agg(*aliased_columns(largest="max(largest)", saving="sum(saving)"))
            .select("largest", "saving")
            .collect()
        )
        savings = list(accumulate((row.saving for row in buckets), initial=0.0))
        return [0, *(row.largest for row in buckets)][savings.index(max(savings))]

    def _postings(self, prefixes: DataFrame, boundary: int) -> DataFrame:
        """Return one posting per set and ``signature``.

        The larger set in a pair determines the join strategy, so a set is also indexed under the
        strategy that a larger match would use. These extra postings have ``own_route`` false.
        """
        too_small_for_subsets = f"{self.needed_overlap('size')} < {self.subset_size}"
        uses_subsets = f"size <= {boundary} AND NOT {too_small_for_subsets}"
        needs_list_scan = f"size >= {self.needed_overlap(str(boundary + 1))} OR {too_small_for_subsets}"
        small_sets = prefixes.filter(f"size <= {boundary}").withColumn(
            "own_route", expr(uses_subsets)
        )
        scan_sets = prefixes.filter(needs_list_scan).withColumn(
            "own_route", ~expr(uses_subsets)
        )
        return self._subsets(small_sets, self.subset_size).unionByName(
            self._subsets(scan_sets, 1)
        )

    def _subsets(self, prefixes: DataFrame, subset_size: int) -> DataFrame:
        """Enumerate the prefix subsets of ``subset_size`` that can start a large enough overlap.

        ``reach`` is the maximum possible overlap when the subset holds the rarest common members.
        """
        prefix_length = f"shared - {self.needed_overlap('size')} + {subset_size}"
        subsets = prefixes.withColumns(
            column_map(signature=f"{subset_size}L", passed="0")
        )
        for _ in range(subset_size):
            remaining_members = f"slice(prefix, passed + 1, {prefix_length} - passed)"
            subsets = (
                subsets.selectExpr(
                    "*", f"posexplode({remaining_members}) AS (skipped, member)"
                )
                .withColumns(
                    column_map(
                        signature="xxhash64(signature, member)",
                        passed="passed + skipped + 1",
                    )
                )
                .drop("skipped", "member")
            )
        return subsets.selectExpr(
            "*", f"shared - passed + {subset_size} AS reach"
        ).drop("prefix", "passed")

    def _pairs_across_stars(self, postings: DataFrame, scratch: Scratch) -> DataFrame:
        """Return candidate pairs that share a signature but belong to different star clusters.

        Each inverted list is probed only by sets outside its ``leader`` cluster. Every unshared
        member or differing parity bit implies a member in the symmetric difference, which bounds
        the overlap and prunes most pairs in the join condition.
        """
        multi_cluster_lists = (
            postings.groupBy("signature")
            .agg(
                *aliased_columns(
                    leader="max_by(star, list_entries / size)",
                    slices=f"ceil(count(*) / {LIST_SLICE})",
                    is_mixed="min(star) < max(star)",
                )
            )
            .filter("is_mixed")
        )
        entries = scratch.materialize(
            postings.join(materialize_lookup(multi_cluster_lists, scratch), "signature")
        )
        probe_side = entries.filter("star <> leader").selectExpr(
            "*", "explode(sequence(0L, slices - 1)) AS slice"
        )
        index_side = entries.selectExpr("*", "pmod(xxhash64(set_id), slices) AS slice")
        hamming_distance = " + ".join(
            f"bit_count(x.bits{k} ^ y.bits{k})" for k in range(_BITMAP_WORDS)
        )
        max_overlap = f"least(x.reach, y.reach, (x.shared + y.shared - ({hamming_distance})) DIV 2)"
        join_condition = (
            "x.signature = y.signature AND x.slice = y.slice AND (x.own_route OR y.own_route) "
            f"AND (y.star = y.leader OR x.star < y.star) AND {self._suffices(max_overlap)}"
        )
        return (
            probe_side.alias("x")
            .join(index_side.alias("y"), expr(join_condition))
            .selectExpr(
                "least(x.set_id, y.set_id) AS a", "greatest(x.set_id, y.set_id) AS b"
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        return (
            pairs.join(sets.alias("x"), expr("a = x.set_id"))
            .join(sets.alias("y"), expr("b = y.set_id"))
            .filter(self._suffices("size(array_intersect(x.members, y.members))"))
            .select("a", "b")
        )

    def _suffices(self, overlap: str) -> str:
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"{overlap} * {numerator + denominator}L >= (x.size + y.size) * {numerator}L"


def _find_common_prefix_candidates(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each set ``a`` with the signature match ``b`` that has the most common prefix."""
    centers = (
        postings.groupBy("signature")
        .agg(
            *aliased_columns(
                center="max(struct(list_entries / size, set_id))", entries="count(*)"
            )
        )
        .filter("entries > 1")
    )
    return (
        postings.join(materialize_lookup(centers, scratch), "signature")
        .groupBy(*aliased_columns(a="set_id"))
        .agg(*aliased_columns(b="max(center).set_id"))
        .filter("a <> b")
    )

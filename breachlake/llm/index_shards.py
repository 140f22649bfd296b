"""Co-partition queries and indexed vectors into cogroups of bounded size.

Each group pairs one shard of rows with one block of queries. A small query set is sent to every
shard, which replicates each row once per block. A large query set is routed only to the shards
containing its probed buckets, which replicates each row once per hash table, with further copies
only when a shard receives more than one block of queries. Both strategies compare a query with
every row in the buckets it probes.
"""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.llm.cross_polytope import CrossPolytopeHash
from breachlake.llm.support import materialize_lookup
from breachlake.scratch import Scratch

QUERIES_PER_BLOCK = 1024

# Approximate number of a hash table's buckets for which one task computes offsets.
BUCKETS_PER_SECTION = 1_000_000


class CogroupInputs(NamedTuple):
    """Queries and indexed rows, both with the cogroup keys ``shard`` and ``block``."""

    queries: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class Shards:
    """``rows`` with ``buckets`` and a random ``salt``, split into ``count`` shards of ``size``."""

    rows: DataFrame
    count: int
    size: int
    hashing: CrossPolytopeHash

    def cheapest_meeting(self, queries: DataFrame, probes: int) -> CogroupInputs:
        """Build the cogroup inputs using the strategy with the least row replication.

        ``queries`` should be materialized, and ``probes`` is the number of probes per query.
        """
        blocks = _count_query_blocks(queries)
        if self.copies_by_bucket(blocks, probes) < blocks:
            return self.by_bucket(queries)
        return self.everywhere(queries)

    def copies_by_bucket(self, blocks: int, probes: int) -> int:
        """Estimate the replication factor of ``by_bucket``, assuming uniform probes per shard."""
        num_tables = self.hashing.tables
        num_destinations = min(num_tables * self.count, self.hashing.bucket_count)
        return num_tables * ceil(blocks * min(probes / num_destinations, 1))

    def everywhere(self, queries: DataFrame) -> CogroupInputs:
        """Shard the rows by salt, ignoring buckets, and replicate each query to every shard."""
        num_blocks = _count_query_blocks(queries)
        return CogroupInputs(
            queries.selectExpr(
                "*",
                f"explode(sequence(0L, {self.count - 1})) AS shard",
                f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
            ),
            self.rows.selectExpr(
                "vec_id",
                "embedding",
                "buckets",
                f"pmod(salt, {self.count}) AS shard",
                f"explode(sequence(0L, {num_blocks - 1})) AS block",
            ),
        )

    def by_bucket(self, queries: DataFrame) -> CogroupInputs:
        """Shard each hash table in bucket order and route each query by its ``probes``.

        Salting spreads a skewed bucket over several shards. Unqueried shards are not shuffled.
        """
        scratch = Scratch(self.rows.sparkSession)
        bucket_offsets = materialize_lookup(self._bucket_places(), scratch)
        shard_range = (
            f"sequence(start DIV {self.size}, (start + size - 1) DIV {self.size})"
        )
        query_routes = scratch.materialize(
            queries.selectExpr("vec_id", "explode(probes) AS bucket")
            .join(bucket_offsets, "bucket")
            .selectExpr("vec_id", "bucket", f"explode({shard_range}) AS shard")
            .groupBy("vec_id", "shard")
            .agg(*aliased_columns(probes="collect_list(bucket)"))
        )
        block_counts = materialize_lookup(
            query_routes.groupBy("shard").agg(
                *aliased_columns(blocks=f"ceil(count(*) / {QUERIES_PER_BLOCK})")
            ),
            scratch,
        )
        return CogroupInputs(
            query_routes.join(queries.drop("probes"), "vec_id")
            .join(block_counts, "shard")
            .selectExpr(
                *queries.columns, "shard", "pmod(xxhash64(vec_id), blocks) AS block"
            ),
            self.rows.selectExpr(
                "vec_id", "embedding", "salt", "explode(buckets) AS bucket"
            )
            .join(bucket_offsets, "bucket")
            .selectExpr("*", f"(start + pmod(salt, size)) DIV {self.size} AS shard")
            .join(block_counts, "shard")
            .selectExpr(
                "vec_id",
                "embedding",
                "array(bucket) AS buckets",
                "shard",
                "explode(sequence(0L, blocks - 1)) AS block",
            ),
        )

    def _bucket_places(self) -> DataFrame:
        """Compute each ``bucket``'s ``size`` and ``start`` offset, contiguous within a section."""
        capacity = self.count * self.size
        table_size = self.hashing.table_size
        num_sections = ceil(min(table_size, capacity) / BUCKETS_PER_SECTION)
        section = f"(bucket DIV {table_size}L * {num_sections} + pmod(xxhash64(bucket), {num_sections}))"
        offset_in_section = (
            f"sum(size) OVER (PARTITION BY {section} ORDER BY bucket) - size"
        )
        return (
            self.rows.selectExpr("explode(buckets) AS bucket")
            .groupBy("bucket")
            .agg(*aliased_columns(size="count(*)"))
            .selectExpr("*", f"{section} * {capacity}L + {offset_in_section} AS start")
        )


def _count_query_blocks(queries: DataFrame) -> int:
    return ceil(queries.count() / QUERIES_PER_BLOCK) or 1

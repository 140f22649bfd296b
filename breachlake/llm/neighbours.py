"""Approximate nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

The index is split into shards of bounded size, so a skewed bucket or a heavily duplicated vector
is spread across tasks. Each task probes one shard for one block of queries, and the per-shard
top-k results are merged.
"""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc

from breachlake.functions.expressions import aliased_columns
from breachlake.llm.cross_polytope import CrossPolytopeHash, Neighbourhood
from breachlake.llm.index_shards import CogroupInputs, Shards
from breachlake.llm.support import apply_batched_udf, hash_sample, ship_library
from breachlake.scratch import Scratch, materialize

NUM_HASH_TABLES = 16
TARGET_RECALL = 0.98
SHARD_ROWS = 16_384

# Number of indexed rows whose exact neighbours calibrate the probe count for the target recall.
CALIBRATION_ROWS = 128

# Split buckets averaging over BUCKET_ROWS rows, as long as PROBE_BUDGET meets the target recall.
BUCKET_ROWS = 64
PROBE_BUDGET = 8192

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of all valid vectors of one ``dimension``, hashed and stored in ``shards``."""

    shards: Shards
    dimension: int
    hashing: CrossPolytopeHash

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        tables: int = NUM_HASH_TABLES,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        A row is ignored, here and as a query, if its id or vector is null, or if the vector is
        zero, has a null or non-finite component, or does not have the most common dimension.
        Larger tables use more rotations so that candidates per query do not grow with table size.
        """
        ship_library(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(
            *aliased_columns(dimension="size(embedding)")
        ).count()
        dimension, row_count = dimension_counts.orderBy(
            desc("count"), "dimension"
        ).first() or (1, 0)
        hashing = CrossPolytopeHash(dimension, tables, seed)
        # The salt is derived from row position and materialized, so even duplicates spread evenly.
        rows = valid_vectors.filter(f"size(embedding) = {dimension}").select(
            "*", *aliased_columns(salt="xxhash64(monotonically_increasing_id())")
        )
        shards = Shards(
            _assign_buckets(rows, hashing),
            ceil(row_count / shard_rows) or 1,
            shard_rows,
            hashing,
        )
        return cls(shards, dimension, hashing)._refined(row_count)

    def search(
        self, queries: DataFrame, k: int = 10, probes: int | None = None
    ) -> DataFrame:
        """Find the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact Euclidean distance in double precision, with ties broken by smaller
        id. Rows with the query's own id are excluded. A duplicate id is returned once, at its
        minimum distance, and queries are deduplicated by id. If there are fewer than ``k`` other
        rows, all are returned, and an empty table returns no rows. ``probes`` defaults to the
        result of ``probes_for``. Queries with fewer than ``k`` candidates fall back to
        ``exact_search``.
        """
        num_probes = probes or self.probes_for(TARGET_RECALL, k)
        hashing = self.hashing
        probe_buckets = apply_batched_udf(
            lambda vector: np.sort(hashing.probes(np.array(vector), num_probes)),
            "array<bigint>",
            "embedding",
        )
        prepared_queries = materialize(
            self._askable(queries).withColumn("probes", probe_buckets)
        )
        results = materialize(
            _search_shards(
                self.shards.cheapest_meeting(prepared_queries, num_probes), k
            )
        )
        complete_ids = results.filter(f"rank = {k}").select("query_id")
        fallback_queries = prepared_queries.join(
            complete_ids.toDF("vec_id"), "vec_id", "anti"
        )
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "semi").union(
            self.exact_search(fallback_queries, k)
        )

    def exact_search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run a brute-force version of ``search`` that compares every query with every row."""
        return _search_shards(
            self.shards.everywhere(materialize(self._askable(queries))), k
        )

    def probes_for(
        self, recall: float, k: int = 10, sample_rows: int = CALIBRATION_ROWS
    ) -> int:
        """Return the minimum probe count that reaches ``recall`` on ``sample_rows`` sampled rows.

        Clustered vectors need few probes. The count grows as high as needed when neighbours are
        barely closer than other rows, or when vector magnitude matters as well as direction.
        """
        ground_truth = self._neighbourhoods(k, sample_rows)
        limit = PROBE_BUDGET
        while (
            num_probes := self.hashing.probes_needed(ground_truth, recall, limit)
        ) is None:
            limit *= 4
        return num_probes

    def _refined(self, row_count: int) -> "NeighbourIndex":
        """Return the index with rotations added to split large buckets, as far as recall allows."""
        hashing, ground_truth = self.hashing, None
        while row_count > BUCKET_ROWS * hashing.table_size:
            ground_truth = ground_truth or self._neighbourhoods()
            if (
                hashing.finer().probes_needed(ground_truth, TARGET_RECALL, PROBE_BUDGET)
                is None
            ):
                break
            hashing = hashing.finer()
        if hashing is self.hashing:
            return self
        shards = replace(
            self.shards,
            rows=_assign_buckets(self.shards.rows, hashing),
            hashing=hashing,
        )
        return replace(self, shards=shards, hashing=hashing)

    def _neighbourhoods(
        self, k: int = 10, sample_rows: int = CALIBRATION_ROWS
    ) -> list[Neighbourhood]:
        """Sample up to ``sample_rows`` indexed vectors and find their exact ``k`` neighbours."""
        rows = self.shards.rows
        with Scratch(rows.sparkSession) as scratch:
            sample = scratch.materialize(
                self._askable(hash_sample(rows, sample_rows, "vec_id"))
            )
            ground_truth = scratch.materialize(
                _search_shards(self.shards.everywhere(sample), k)
            )
            results = (
                rows.join(ground_truth.hint("broadcast"), "vec_id")
                .groupBy("query_id", "vec_id")
                .agg(*aliased_columns(embedding="min(embedding)"))
                .groupBy("query_id")
                .agg(*aliased_columns(neighbours="collect_list(embedding)"))
                .collect()
            )
            vectors = dict(sample.collect())
        return [
            Neighbourhood(np.array(vectors[query_id]), np.array(neighbours))
            for query_id, neighbours in results
        ]

    def _askable(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_vectors(queries).filter(
            f"size(embedding) = {self.dimension}"
        )
        return valid_queries.groupBy("vec_id").agg(
            *aliased_columns(embedding="min(embedding)")
        )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``; 1 if ``exact`` is empty."""
    hits = approximate.selectExpr("query_id", "vec_id", "1 AS hit")
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _assign_buckets(rows: DataFrame, hashing: CrossPolytopeHash) -> DataFrame:
    """Add each embedding's hash ``buckets`` to ``rows`` and materialize the result."""

    @arrow_udf("array<bigint>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        bucket_ids = hashing.buckets(_to_matrix(embeddings)).ravel()
        return pa.FixedSizeListArray.from_arrays(bucket_ids, hashing.tables).cast(
            pa.list_(pa.int64())
        )

    return materialize(rows.withColumn("buckets", compute_buckets("embedding")))


def _search_shards(inputs: CogroupInputs, k: int) -> DataFrame:
    return (
        inputs.queries.groupBy("shard", "block")
        .cogroup(inputs.rows.groupBy("shard", "block"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id bigint, vec_id bigint, score double",
        )
        .groupBy("query_id", "vec_id")
        .agg(*aliased_columns(score="min(score)"))
        .selectExpr(
            "query_id",
            "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank",
            "vec_id",
            "score",
        )
        .filter(f"rank <= {k}")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    return typed.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), -1)


class _ShardIndex:
    """One shard's hash tables, stored as row indices sorted by bucket."""

    def __init__(self, buckets: np.ndarray):
        order = np.argsort(buckets, axis=None)
        self._buckets = buckets.ravel()[order]
        self._rows = order // buckets.shape[1]
        self._row_count = len(buckets)

    def holds(self, probes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that fall in any bucket in ``probes``."""
        starts = self._buckets.searchsorted(probes)
        sizes = self._buckets.searchsorted(probes, "right") - starts
        positions = np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(
            sizes.sum()
        )
        mask = np.zeros(self._row_count, bool)
        mask[self._rows[positions]] = True
        return mask


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _NEIGHBOURS_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"])
    shard_index = (
        _ShardIndex(_to_matrix(shard["buckets"]))
        if "probes" in queries.column_names
        else None
    )
    results = []
    for i, query in enumerate(_to_matrix(queries["embedding"])):
        query_id = queries["vec_id"][i].as_py()
        is_candidate = ids != query_id
        if shard_index:
            is_candidate &= shard_index.holds(queries["probes"][i].values.to_numpy())
        diffs = vectors[is_candidate]
        diffs -= query
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        results += [
            (query_id, *pair)
            for pair in _top_k_distinct(ids[is_candidate], distances, k)
        ]
    return (
        pa.table(list(zip(*results)), _NEIGHBOURS_SCHEMA)
        if results
        else _NEIGHBOURS_SCHEMA.empty_table()
    )


def _top_k_distinct(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> list[tuple[int, float]]:
    """Return the ``k`` nearest distinct ids with their distances.

    Only the nearest rows are sorted, unless they contain fewer than ``k`` distinct ids.
    """
    max_distance = np.partition(distances, k - 1)[k - 1] if len(ids) > k else np.inf
    candidates = np.flatnonzero(distances <= max_distance)
    if len(np.unique(ids[candidates])) < k:
        candidates = np.arange(len(ids))
    ranked = candidates[np.lexsort((ids[candidates], distances[candidates]))]
    top_k = ranked[np.sort(np.unique(ids[ranked], return_index=True)[1])[:k]]
    return list(zip(ids[top_k].tolist(), distances[top_k].tolist()))

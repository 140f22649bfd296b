"""Group near-duplicate documents by the Jaccard similarity of their word shingles."""

from fractions import Fraction
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.llm.size_aware_join import SizeAwareJoin
from breachlake.llm.support import apply_batched_udf, materialize_lookup, to_utf8
from breachlake.operators.components import connected_components
from breachlake.scratch import Scratch, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Fraction of shingles checked for uniqueness, as a multiple of the unique fraction needed to
# prune a text.
_SEARCH_MARGIN = 2.5

# An odd multiplier that mixes 64-bit hashes (2**64 over the golden ratio).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of distinct
    shingles of ``shingle_words`` words, compared by 64-bit hash; a shorter text is one shingle.
    Two documents share an edge if their Jaccard similarity is at least ``similarity``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. There are no false
    negatives. ``boundary`` overrides the join's cutoff between small and large sets.

    A null or blank text has no shingles and forms its own component. Texts are never truncated.
    Rows with a duplicate id each get their own text's component, a row with a null id matches
    nothing and gets a null component, and an empty table returns no rows.
    """
    similarity_join = SizeAwareJoin(Fraction(str(similarity)), boundary=boundary)
    texts = docs.select("doc_id", to_utf8("text").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        doc_digests = scratch.materialize(
            _build_shingle_sets(texts, shingle_words, share=0).drop("members")
        )
        digest_groups = scratch.materialize(
            doc_digests.filter("size > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "size")
            .agg(*aliased_columns(first_id="min(doc_id)", copies="count(*)"))
        )
        candidate_ids = materialize_lookup(
            _find_candidate_ids(texts, digest_groups, shingle_words, similarity_join),
            scratch,
        )
        shingle_sets = scratch.materialize(
            _build_shingle_sets(
                texts.join(candidate_ids, "doc_id", "semi"), shingle_words, share=1
            )
            .dropDuplicates(["digest"])
            .selectExpr(
                "monotonically_increasing_id() AS set_id", "digest", "size", "members"
            )
        )
        components = connected_components(
            similarity_join.spanning_links(shingle_sets, scratch), scratch
        )
        digest_components = components.join(
            shingle_sets.selectExpr("set_id AS node", "digest"), "node"
        )
        return materialize(
            doc_digests.join(
                _assign_component_ids(digest_groups, digest_components, scratch),
                "digest",
                "left",
            ).selectExpr(
                "doc_id",
                "size AS n_shingles",
                "nvl2(doc_id, coalesce(component_id, doc_id), NULL) AS component_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each near-duplicate group.

    An id is kept, once per distinct text, if any of its texts represents a group. Rows with a null
    id or no words belong to no group and are kept. Retained texts are shuffled only if there are
    too many dropped ids to broadcast.
    """
    groups = group_near_duplicates(docs, shingle_words, similarity).filter(
        "doc_id IS NOT NULL"
    )
    scratch = Scratch(docs.sparkSession)
    duplicate_ids = scratch.materialize(
        groups.groupBy("doc_id")
        .agg(
            *aliased_columns(leads="bool_or(doc_id = component_id)", copies="count(*)")
        )
        .filter("NOT leads OR copies > 1")
    )
    deduplicated = docs.join(
        materialize_lookup(duplicate_ids.select("doc_id"), scratch), "doc_id", "anti"
    )
    repeated_ids = duplicate_ids.filter("leads").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_docs = docs.join(
            materialize_lookup(repeated_ids, scratch), "doc_id", "semi"
        )
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
        shingles += hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def _describe(text: bytes, shingle_words: int, highest: int) -> tuple:
    shingles = shingle_hashes(text, shingle_words)
    sampled = shingles[: shingles.searchsorted(np.uint64(highest), "right")]
    return len(shingles), xxhash.xxh3_128_digest(shingles), sampled.view(np.int64)


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, share: float
) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``members`` of each text's shingle set.

    ``members`` is limited to the lowest ``share`` of the hash range; the others cover the full set.
    """
    max_hash = min(int(share * 2**64), 2**64 - 1)
    shingle_struct = apply_batched_udf(
        partial(_describe, shingle_words=shingle_words, highest=max_hash),
        "size bigint, digest binary, members array<bigint>",
        "text",
    )
    return texts.select("doc_id", shingle_struct.alias("shingles")).select(
        "doc_id", "shingles.*"
    )


def _find_candidate_ids(
    texts: DataFrame,
    digest_groups: DataFrame,
    shingle_words: int,
    similarity_join: SizeAwareJoin,
) -> DataFrame:
    """Return a representative id for each distinct shingle set, pruning those that cannot match.

    A shingle unique to one text cannot be part of an overlap, and most texts have far more unique
    shingles than the threshold allows. Sampling part of the hash range finds enough to prune them
    at a fraction of the shuffle cost. The remaining texts enter the join with all their shingles.
    """
    sample_fraction = _SEARCH_MARGIN * (1 - similarity_join.threshold)
    unique_shingles = (
        _build_shingle_sets(texts, shingle_words, sample_fraction)
        .selectExpr("doc_id", "explode(members) AS member")
        .groupBy("member")
        .agg(*aliased_columns(holders="count(*)", doc_id="min(doc_id)"))
        .filter("holders = 1")
    )
    return (
        digest_groups.selectExpr("first_id AS doc_id", "size AS shareable", "size")
        .union(unique_shingles.selectExpr("doc_id", "-1L", "NULL"))
        .groupBy("doc_id")
        .agg(*aliased_columns(shareable="sum(shareable)", size="min(size)"))
        .filter(f"shareable >= {similarity_join.needed_overlap('size')}")
        .select("doc_id")
    )


def _assign_component_ids(
    digest_groups: DataFrame, digest_components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map ``digest`` to ``component_id`` for each shingle set with exact or near duplicates."""
    duplicate_groups = scratch.materialize(
        digest_groups.join(digest_components, "digest", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
    )
    in_component = duplicate_groups.filter("component IS NOT NULL")
    min_ids = in_component.groupBy("component").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    return materialize_lookup(
        in_component.join(materialize_lookup(min_ids, scratch), "component")
        .select("digest", "component_id")
        .union(
            duplicate_groups.filter("component IS NULL").select("digest", "first_id")
        ),
        scratch,
    )

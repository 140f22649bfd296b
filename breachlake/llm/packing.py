"""Pack documents into training sequences of several context lengths.

Follows hierarchical balance packing (Yao et al., 2025). Each document is assigned to the smallest
tier that fits it. Tiers are packed longest first, and gaps in their context windows are filled
from shorter tiers. Sequences with the same tier and similar attention cost are then batched into
a training step to balance load across devices.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from breachlake.functions.expressions import aliased_columns
from breachlake.llm.support import ship_library, to_utf8
from breachlake.llm.tokens import ID_BYTES, shared_encoder
from breachlake.operators.numbering import assign_positions
from breachlake.scratch import Scratch

TIERS = (256, 512, 1024, 2048)

# A task packs this many tokens at a time, which bounds its memory.
POOL_TOKENS = 4_000_000

# Avoid creating fragments with fewer tokens than this when filling a gap.
_SHORT_FRAGMENT = 32

_ROWS_PER_BATCH = 500
_SEQUENCES_PER_TASK = 2**32
_PACKED_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
    | dict.fromkeys(("sequence_id", "offset", "tier", "padding"), pa.int64())
)


@dataclass(frozen=True)
class PackedCorpus:
    """The two input tables for a training run.

    ``pieces``: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``ids`` (see
    ``tokens``), ``sequence_id`` and ``offset`` in that sequence.
    ``sequences``: ``sequence_id``, ``tier``, ``padding``, ``attention_cost`` (the sum of squared
    piece lengths), ``step_id`` and ``device``.
    """

    pieces: DataFrame
    sequences: DataFrame

    def checksummed(self) -> DataFrame:
        """Return the pieces with ``ids_crc32``, a checksum of their token ids."""
        return self.pieces.selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )

    def manifest(self) -> DataFrame:
        """Return each piece's checksum, tier, step and device, dropping ``ids`` before the join."""
        summary = self.checksummed().drop("ids")
        scheduled = summary.join(self.sequences, "sequence_id")
        return scheduled.select(*summary.columns, "tier", "step_id", "device")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Iterable[int] = TIERS,
    devices: int = 8,
) -> PackedCorpus:
    """Tokenize each ``text``, append ``end_id`` and pack every token into exactly one sequence.

    A document is split when it exceeds the longest tier, or to fill a gap that no whole piece
    fits. Every sequence therefore matches its tier's length, except each task's last and shortest
    one. Those are pooled and repacked in a second pass, and no other tokens are shuffled. The
    result is materialized so that executor loss cannot change it.

    A null or empty text produces only ``end_id``. Rows with a duplicate or null ``doc_id`` are
    packed normally, pieces of equal length are interchangeable, and an empty table returns no rows.
    """
    tiers = sorted(set(tiers), reverse=True)
    if not tiers or tiers[-1] < 1 or devices < 1:
        raise ValueError("packing needs positive tiers and at least one device")
    spark = docs.sparkSession
    ship_library(spark)
    scratch = Scratch(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize = partial(
        _tokenize_batch, definition=tokenizer_broadcast, end_id=end_id, longest=tiers[0]
    )
    texts = docs.select(docs["doc_id"].cast("bigint"), to_utf8("text").alias("text"))
    packed = scratch.materialize(
        _pack_partitions(texts, tokenize, tiers, pass_number=0)
    )

    underfilled = packed.where("padding > 0")
    num_underfilled = underfilled.where("offset = 0").count()
    if num_underfilled > 1:
        repartitioned = underfilled.select(*Piece._fields).repartition(
            ceil(num_underfilled * tiers[-1] / POOL_TOKENS)
        )
        repacked = scratch.materialize(
            _pack_partitions(repartitioned, _deserialize_pieces, tiers, pass_number=1)
        )
        packed = packed.where("padding = 0").union(repacked)
    sequences = _assign_steps_and_devices(packed, tiers[0], devices, scratch)
    return PackedCorpus(packed.drop("tier", "padding"), sequences)


class Piece(NamedTuple):
    """A contiguous span of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        end = min(end, self.length)
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.start + start, end - start, self.doc_tokens, ids)


class PiecePool:
    """A buffer of pieces to be packed, sorted by length and therefore by tier."""

    def __init__(self) -> None:
        self.tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        self.tokens += piece.length
        insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def windows(self, tiers: list[int]) -> Iterator[tuple[int, list[Piece]]]:
        """Drain the pool into ``(tier, window)`` pairs. ``tiers`` must be in descending order."""
        for tier, shorter_tier in zip(tiers, [*tiers[1:], 0]):
            while self._lengths and self._lengths[-1] > shorter_tier:
                if shorter_tier and self.tokens < tier:
                    # Too few tokens remain to fill this window; split the piece for the next tier.
                    self.add(self._take(-1, shorter_tier))
                    continue
                window = [self._take(-1, tier)]
                gap = tier - window[0].length
                while gap and self.tokens:
                    window.append(self._take(self._best_filler(gap), gap))
                    gap -= window[-1].length
                yield tier, window

    def _best_filler(self, gap: int) -> int:
        """Return the index of the piece that best fills ``gap``.

        Prefer an exact fit, then the longest piece that leaves a usable gap, then a piece to split.
        """
        num_fitting = bisect_right(self._lengths, gap)
        if num_fitting and self._lengths[num_fitting - 1] == gap:
            return num_fitting - 1
        if num_with_slack := bisect_right(self._lengths, gap - _SHORT_FRAGMENT):
            return num_with_slack - 1
        return min(
            bisect_left(self._lengths, gap + _SHORT_FRAGMENT), len(self._lengths) - 1
        )

    def _take(self, index: int, max_tokens: int) -> Piece:
        """Pop the piece at ``index``, returning any tokens beyond ``max_tokens`` to the pool."""
        piece = self._pieces[self._lengths.pop(index)].pop()
        self.tokens -= piece.length
        if piece.length <= max_tokens:
            return piece
        self.add(piece.part(max_tokens, piece.length))
        return piece.part(0, max_tokens)


def _tokenize_batch(
    batch: pa.RecordBatch, definition: Broadcast, end_id: int, longest: int
) -> Iterator[Piece]:
    encoder = shared_encoder(definition.value)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        ids = encoder.encode(text.as_py()) + end_bytes
        length = len(ids) // ID_BYTES
        document = Piece(doc_id, 0, length, length, ids)
        for start in range(0, length, longest):
            yield document.part(start, start + longest)


def _deserialize_pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
    return (Piece(**row) for row in batch.to_pylist())


def _pack_partitions(
    df: DataFrame, extract_pieces: Callable, tiers: list[int], pass_number: int
) -> DataFrame:
    """Pack each partition separately. The first pass assigns even sequence ids, the second odd."""

    def iter_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, list[Piece]]]:
        pool = PiecePool()
        for batch in batches:
            for piece in extract_pieces(batch):
                pool.add(piece)
                if pool.tokens >= POOL_TOKENS:
                    yield from pool.windows(tiers)
        yield from pool.windows(tiers)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = (
            2 * _SEQUENCES_PER_TASK * TaskContext.get().partitionId() + pass_number
        )
        packed_rows = []
        for sequence_id, (tier, window) in zip(
            count(first_id, 2), iter_windows(batches)
        ):
            offset = 0
            padding = tier - sum(piece.length for piece in window)
            for piece in window:
                packed_rows.append((*piece, sequence_id, offset, tier, padding))
                offset += piece.length
            if len(packed_rows) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*packed_rows)), _PACKED_PIECES_SCHEMA)
                packed_rows = []
        if packed_rows:
            yield pa.record_batch(list(zip(*packed_rows)), _PACKED_PIECES_SCHEMA)

    return df.mapInArrow(pack_partition, from_arrow_schema(_PACKED_PIECES_SCHEMA))


def _assign_steps_and_devices(
    packed: DataFrame, longest: int, devices: int, scratch: Scratch
) -> DataFrame:
    """Sort each tier's sequences by attention cost, batch into steps and round-robin over devices.

    Per step, a device gets one sequence of the longest tier or as many shorter ones as fit in it.
    """
    costs = packed.groupBy("sequence_id", "tier", "padding").agg(
        *aliased_columns(attention_cost="sum(length * length)")
    )
    positions = assign_positions(
        costs, ["tier"], ["attention_cost", "sequence_id"], scratch
    )
    step_expr = "CAST(NULL AS bigint)"
    device_expr = "NULL"
    step_offset = 0
    for (tier,), tier_start in positions.starts.items():
        sequences_per_step = devices * (longest // tier)
        step_expr = f"if(tier = {tier}, {step_offset} + (ordinal - {tier_start}) DIV {sequences_per_step}, {step_expr})"
        device_expr = (
            f"if(tier = {tier}, (ordinal - {tier_start}) % {devices}, {device_expr})"
        )
        step_offset += ceil(positions.sizes[tier,] / sequences_per_step)
    return positions.rows.selectExpr(
        *costs.columns, f"{step_expr} AS step_id", f"int({device_expr}) AS device"
    )

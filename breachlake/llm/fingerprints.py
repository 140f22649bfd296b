"""Context-triggered piecewise hashing of text (based on Kornblum, 2006).

Text is split wherever a rolling hash of the last twelve bytes hits a trigger value, and each chunk
is hashed to one signature character. Cut points depend only on the preceding bytes, so an edit
changes the signature only locally. The fingerprint format is ``block_size:fine:coarse:checksum``,
with signatures for expected chunk lengths of ``block_size`` and ``2 * block_size`` bytes.
"""

import string
import zlib
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame

from breachlake.llm.support import apply_batched_udf, to_utf8

# The block size is the smallest power of two that yields fewer cut points than this.
MAX_CUT_POINTS = 96

# Signatures must share this many consecutive chunks to rule out chance matches. For very small
# chunks, the shared run must also cover this many bytes or half of one of the texts.
COMMON_RUN = 7
COMMON_BYTES = 20

_WINDOW = 12
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_LEVELS = 40
_SCAN_BYTES = 2**18

# An odd multiplier that mixes 64-bit values (2**64 divided by the golden ratio).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_fingerprints(
    docs_df: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column ``name`` containing the fingerprint of each row's full ``text``.

    Longer texts use larger blocks, so signatures are never truncated. Null is treated as empty, and
    equal texts have equal fingerprints. Duplicate rows are kept, and empty input yields no rows.
    """
    return docs_df.withColumn(
        name, apply_batched_udf(fingerprint_of, "string", to_utf8(text))
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Score two fingerprints: 1 for equal texts, 0 for unrelated ones, null if either is null.

    Otherwise the score is one minus the signatures' edit distance (insertions and deletions)
    divided by their total length. Signatures are compared only at shared block sizes, so texts
    whose block sizes differ by more than a factor of two are treated as unrelated.
    """
    return apply_batched_udf(likeness_of, "double", first, second)


def fingerprint_of(text: bytes) -> str:
    """Compute the fingerprint of a UTF-8 encoded text."""
    cut_points, hashes = _find_cut_points(text)
    # A position is a cut point at block size 2**n if its hash has at least n leading zero bits.
    level = (
        min(65 - int(hashes.max()).bit_length(), _LEVELS)
        if len(cut_points) == MAX_CUT_POINTS
        else 0
    )
    fine, coarse = (
        _compute_signature(
            text, sorted(cut_points[hashes <= np.uint64(2 ** (64 - n) - 1)].tolist())
        )
        for n in (level, level + 1)
    )
    return f"{2**level}:{fine}:{coarse}:{zlib.crc32(text):08x}"


def likeness_of(first: str | None, second: str | None) -> float | None:
    """Compute the similarity of two fingerprints."""
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    first_sigs = _parse_signatures(first)
    second_sigs = _parse_signatures(second)
    scores = (
        _signature_similarity(first_sigs[b], second_sigs[b], b)
        for b in first_sigs.keys() & second_sigs.keys()
    )
    return max(scores, default=0.0)


def edit_distance(first: str, second: str) -> int:
    """Compute the insertion/deletion distance using a bit-parallel longest common subsequence."""
    char_masks: dict[str, int] = {}
    for i, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    unmatched = full_mask = (1 << len(first)) - 1
    for char in second:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(second) - len(first) + 2 * unmatched.bit_count()


def _find_cut_points(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``MAX_CUT_POINTS`` positions with the lowest rolling hashes, and those hashes."""
    uint64_view = np.ndarray(
        len(text) + 8, "<u8", bytes(_WINDOW - 1) + text + bytes(8), strides=(1,)
    )
    cut_points = np.empty(0, np.int64)
    hashes = np.empty(0, np.uint64)
    for start in range(0, len(text), _SCAN_BYTES):
        # Two overlapping 8-byte words cover the window that ends at each position.
        end = min(start + _SCAN_BYTES, len(text))
        shift = _WINDOW - 8
        window_hashes = (
            ~uint64_view[start:end] * _HASH_MULTIPLIER
            + uint64_view[start + shift : end + shift]
        ) * _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
        window_hashes *= _HASH_MULTIPLIER
        cut_points = np.concatenate(
            [cut_points, np.arange(start + 1, start + 1 + len(window_hashes))]
        )
        hashes = np.concatenate([hashes, window_hashes])
        if len(cut_points) > MAX_CUT_POINTS:
            lowest_indices = hashes.argpartition(MAX_CUT_POINTS - 1)[:MAX_CUT_POINTS]
            cut_points = cut_points[lowest_indices]
            hashes = hashes[lowest_indices]
    return cut_points, hashes


def _compute_signature(text: bytes, cut_points: list[int]) -> str:
    chunks = (text[start:end] for start, end in pairwise([0, *cut_points, len(text)]))
    return "".join(
        [_ALPHABET[zlib.crc32(chunk) % len(_ALPHABET)] for chunk in chunks if chunk]
    )


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse, _ = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(first: str, second: str, block_size: int) -> float:
    ngram_size = max(
        COMMON_RUN, min(COMMON_BYTES // block_size, len(first) // 2, len(second) // 2)
    )
    ngrams = (first[i : i + ngram_size] for i in range(len(first) - ngram_size + 1))
    if not any(ngram in second for ngram in ngrams):
        return 0.0
    # The texts are known to differ, so use a distance of at least 1 even if the signatures match.
    return 1 - max(edit_distance(first, second), 1) / (len(first) + len(second))

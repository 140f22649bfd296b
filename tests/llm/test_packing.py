"""Tests that sequence packing preserves every token, fills context windows and balances steps."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from breachlake.llm import jobs, tokens
from breachlake.llm.packing import TIERS, Piece, PiecePool
from tests.llm.corpus import create_documents_df, generate_text


def read_tokenizer_definition(name: str = jobs.TOKENIZER) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def pack_into_windows(
    lengths: list[int], tiers: list[int]
) -> list[tuple[int, list[Piece]]]:
    pool = PiecePool()
    for doc_id, length in enumerate(lengths):
        pool.add(Piece(doc_id, 0, length, length, bytes(4 * length)))
    return list(pool.windows(tiers))


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = tokens.TextEncoder(read_tokenizer_definition(name))
    edge_cases = st.sampled_from(
        [*" \t\n\x0b\x1c\x85\xa0'sJßÉΣİ1.!", "\u0301", "ΑΣ", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=200, database=None)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=4)).map("".join), max_size=4)
    )
    def assert_encodings_match(texts):
        encoded = [encoder.encode(text.encode()) for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            encode_without_special_tokens(tokenizer, text) for text in texts
        ]

    assert_encodings_match()


def test_fills_long_window_from_shorter_tiers_and_packs_remainder_in_short_windows():
    windows = pack_into_windows([12, 3, 4, 1, 8], [16, 8, 4])
    assert [(tier, [piece.length for piece in pieces]) for tier, pieces in windows] == [
        (16, [12, 4]),
        (8, [8]),
        (4, [3, 1]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 256), max_size=60))
def test_pads_only_last_window_and_preserves_all_tokens(lengths):
    windows = pack_into_windows(lengths, [256, 64, 16])
    assert all(sum(p.length for p in pieces) == tier for tier, pieces in windows[:-1])
    token_positions = [
        (p.doc_id, p.start + n)
        for _, pieces in windows
        for p in pieces
        for n in range(p.length)
    ]
    assert sorted(token_positions) == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(int(rng.lognormvariate(4, 1.2)), doc_id))
        for doc_id in range(400)
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, " \n"),
        (403, generate_text(30_000, 0)),
        (None, "sin número"),
    ]
    docs = create_documents_df(
        spark, [*rows, rows[0]], "length", "ids", "offset"
    ).repartition(5)

    packed = jobs.pack_training_sequences(docs)
    pieces = packed.checksummed().collect()

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = Counter()
    for doc_id, text in [*rows, rows[0]]:
        ids = [
            *encode_without_special_tokens(tokenizer, text or ""),
            jobs.END_OF_DOCUMENT_ID,
        ]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)

    sequences = {row.sequence_id: row for row in packed.sequences.collect()}
    assert packed.manifest().count() == len(pieces)
    pieces_by_sequence = defaultdict(list)
    costs_by_step = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    for sequence_id, sequence_pieces in pieces_by_sequence.items():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        sequence = sequences[sequence_id]
        assert ([p.offset for p in sequence_pieces], total_length) == (
            offsets,
            sequence.tier - sequence.padding,
        )
        costs_by_step[sequence.tier, sequence.step_id].append(sequence.attention_cost)
    assert sum(row.padding > 0 for row in sequences.values()) <= 1
    assert {tier for tier, _ in costs_by_step} == set(TIERS)
    assert sorted(step for _, step in costs_by_step) == list(range(len(costs_by_step)))
    for (tier, step), costs in costs_by_step.items():
        if next_costs := costs_by_step.get((tier, step + 1)):
            assert tier * len(costs) == 8 * 2048
            assert max(costs) <= min(next_costs)


def test_empty_input_returns_no_sequences(spark):
    assert (
        jobs.pack_training_sequences(create_documents_df(spark, []))
        .manifest()
        .isEmpty()
    )

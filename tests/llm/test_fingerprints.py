"""Tests for piecewise hash fingerprints and their similarity scores."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from breachlake.llm import fingerprints
from breachlake.llm.fingerprints import (
    MAX_CUT_POINTS,
    edit_distance,
    fingerprint_of,
    fingerprint_similarity,
    likeness_of,
    with_fingerprints,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import rows_of


def text_similarity(left: str, right: str) -> float:
    return likeness_of(fingerprint_of(left.encode()), fingerprint_of(right.encode()))


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                prev_costs[j]
                if left_char == right_char
                else min(prev_costs[j + 1], costs[-1]) + 1
            )
    assert edit_distance(left, right) == costs[-1]


@pytest.mark.parametrize("length", [30, 300, 3000, 100_000])
def test_similarity_decreases_with_edit_size_at_any_position(length):
    text = generate_text(length, 1)
    other_text = generate_text(length, 2)
    quarter = len(text) // 4
    small_edits = [f"new {text}", f"{text} new", f"{text[:quarter]}x{text[quarter:]}"]
    large_edits = [
        text[:-quarter] + other_text[:quarter],
        other_text[:quarter] + text[quarter:],
    ]
    assert all(0.9 < text_similarity(text, edited) < 1 for edited in small_edits)
    assert all(0.55 < text_similarity(edited, text) < 0.9 for edited in large_edits)
    assert text_similarity(text, other_text) == 0


def test_compares_adjacent_but_not_distant_block_sizes():
    texts = [generate_text(length, 1) for length in (1000, 2000, 16_000)]
    block_sizes = [int(fingerprint_of(text.encode()).split(":")[0]) for text in texts]
    assert 2 * block_sizes[0] == block_sizes[1] < block_sizes[2]
    assert text_similarity(texts[0], texts[1]) > 0.5
    assert text_similarity(texts[0], texts[2]) == 0


@pytest.mark.parametrize(
    "text", ["a" * 10**6, "\0" * 999, "ab" * 10**5, generate_text(10**5, 3)], ids=len
)
def test_signatures_are_bounded_and_independent_of_scan_size(text, monkeypatch):
    fingerprint = fingerprint_of(text.encode())
    assert len(fingerprint.split(":")[1]) <= MAX_CUT_POINTS
    monkeypatch.setattr(fingerprints, "_SCAN_BYTES", 777)
    assert fingerprint_of(text.encode()) == fingerprint


def test_fingerprints_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "ñ"),
        (3, generate_text(50, 1)),
        (3, generate_text(50, 1)),
    ]
    fingerprinted_df = with_fingerprints(
        create_documents_df(spark, rows, "fingerprint")
    )
    assert rows_of(fingerprinted_df) == [
        (*row, fingerprint_of((row[1] or "").encode())) for row in rows
    ]

    pairs_df = fingerprinted_df.selectExpr(
        "fingerprint a", f"if(doc_id > 0, '{fingerprint_of(b'')}', NULL) b"
    )
    assert rows_of(pairs_df.select(fingerprint_similarity("a", "b"))) == [
        (1,),
        (1,),
        (None,),
        (0,),
        (0,),
    ]
    assert with_fingerprints(fingerprinted_df.limit(0)).isEmpty()

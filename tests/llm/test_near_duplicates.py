"""Tests for the size-aware similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from breachlake.llm import jobs, size_aware_join
from breachlake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from breachlake.llm.size_aware_join import SizeAwareJoin
from breachlake.operators.frames import create_literal_df
from breachlake.session import overridden
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    run_sql_specification,
    generate_words,
)
from tests.support import BROADCAST_LIMIT, MANY_PARTITIONS_CONF, to_multiset, rows_of

SETS_SCHEMA = "set_id bigint, size bigint, members array<bigint>"


def find_similar_pairs(
    sets: dict[int, set], threshold: Fraction
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if x and len(x & y) >= threshold * len(x | y)
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def create_sets_df(spark, sets: dict[int, set]):
    return create_literal_df(
        spark, SETS_SCHEMA, [(set_id, len(s), sorted(s)) for set_id, s in sets.items()]
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = generate_words(
            rng.randint(0, 1), rng.random()
        )
    return edited


@pytest.mark.parametrize(
    ("threshold", "subset_size", "boundary"),
    [("4/5", 2, 0), ("4/5", 2, 12), ("1/2", 3, 1000), ("1/3", 2, None)],
)
def test_connected_components_are_independent_of_size_boundary(
    spark, scratch, monkeypatch, threshold, subset_size, boundary
):
    monkeypatch.setattr(size_aware_join, "LIST_SLICE", 3)
    rng, sets = random.Random(2), {}
    for cluster_id in range(150):
        universe = [rng.getrandbits(63) for _ in range(rng.randint(1, 24))]
        for _ in range(4):
            min_size = max(1, int(len(universe) * float(Fraction(threshold)) * 0.9))
            sets[len(sets)] = set(
                rng.sample(universe, rng.randint(min_size, len(universe)))
            )
        sets[len(sets) - 1].add(cluster_id % 3)
    join = SizeAwareJoin(Fraction(threshold), subset_size, boundary)

    edge_rows = join.spanning_links(create_sets_df(spark, sets), scratch).collect()

    edges = {tuple(sorted(row)) for row in edge_rows}
    expected = find_similar_pairs(sets, Fraction(threshold))
    assert edges <= expected
    assert find_connected_components(sets, edges) == find_connected_components(
        sets, expected
    )


def test_uses_subsets_only_for_small_sets_of_frequent_members(spark, scratch):
    rng = random.Random(3)
    join = SizeAwareJoin(Fraction(4, 5))
    sets = {set_id: set(rng.sample(range(60), 10)) for set_id in range(1500)}
    sets |= {
        set_id: set(rng.sample(range(100, 420), 300)) for set_id in range(1500, 1540)
    }
    assert (
        join.cheapest_boundary(join.prefixes(create_sets_df(spark, sets), scratch))
        == 10
    )


def test_large_near_duplicate_cluster_has_linear_edge_count(spark, scratch):
    sets = {set_id: {*range(40), 100 + set_id} for set_id in range(3000)}
    edges_df = SizeAwareJoin(Fraction(9, 10)).spanning_links(
        create_sets_df(spark, sets), scratch
    )
    assert edges_df.count() == len(sets) - 1


def test_groups_match_brute_force_with_broadcast_disabled(spark):
    rng = random.Random(4)
    shared_passage = generate_words(60, "shared")
    texts = []
    for cluster_id in range(40):
        text = generate_words(
            rng.choice([1, 2, 5, 30, 80, 200]), cluster_id
        ) + shared_passage * (cluster_id % 4 == 0)
        for _ in range(6):
            text = apply_random_edits(text, rng.randint(0, 2), rng)
            texts.append(" ".join(text))
    threshold_words = [f"w{number}" for number in range(12)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:-1]),
        "A\tb",
        "a \x0bB\n",
        "É b",
        "é b",
        "a\xa0b",
    ]
    texts += [
        None,
        "",
        " ",
        None,
        generate_text(20_000, 1),
        generate_text(20_000, 1) + " more",
    ]
    rng.shuffle(texts)
    shingle_sets = {}
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 2, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[start : start + 3]) for start in starts}
    docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "a b")], "size", "digest"
    )

    with overridden(spark, {**MANY_PARTITIONS_CONF, BROADCAST_LIMIT: "-1"}):
        groups = group_near_duplicates(docs, shingle_words=3, similarity=0.9).collect()

    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, Fraction(9, 10))
    )
    expected = [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert to_multiset(groups) == to_multiset([*expected, expected[0], (None, 1, None)])


def test_keeps_one_document_per_group(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    expected = [(1, text), (1, other_text), (4, None), (5, ""), (6, ""), (None, text)]
    docs = create_documents_df(
        spark,
        [*expected, (1, text), (2, text.upper()), (3, f"{other_text} x")],
        "leads",
    )
    deduplicated_df = drop_near_duplicates(docs.select("leads", "text", "doc_id"))
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        ("leads", text, doc_id) for doc_id, text in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_sql_specification(spark, medium_dir):
    expected = run_sql_specification(
        "jaccard_components", "documents", f"{medium_dir}/documents.parquet"
    )
    assert sorted(rows_of(jobs.jaccard_components(spark, medium_dir))) == sorted(
        expected
    )

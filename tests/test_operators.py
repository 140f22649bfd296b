"""Compare the generic operators with brute-force results, running across many partitions."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from breachlake.operators import joins, skew
from breachlake.operators.components import connected_components, build_star_edges
from breachlake.operators.frames import first_per_key, create_literal_df, repeat_rows
from breachlake.operators.numbering import assign_positions, add_row_number_by_key
from breachlake.operators.quantiles import discrete_quantiles
from breachlake.operators.similarity import find_similar_sets
from breachlake.session import overridden
from tests.support import (
    BROADCAST_LIMIT,
    MANY_PARTITIONS_CONF,
    to_multiset,
    get_final_plan,
    rows_of,
)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with overridden(spark, MANY_PARTITIONS_CONF):
        yield


def get_partition_sizes(df) -> list[int]:
    return list(Counter(rows_of(df.selectExpr("spark_partition_id()"))).values())


def test_positions_follow_code_point_order_without_gaps(spark, scratch):
    rng = random.Random(1)
    alphabet = "aZé\N{GRINNING FACE}\N{FULLWIDTH LATIN CAPITAL LETTER A} "
    rows = list(
        {(rng.randint(1, 3), "".join(rng.choices(alphabet, k=4))) for _ in range(900)}
    )
    df = create_literal_df(spark, "kind int, name string", rows).repartition(5)

    positions = assign_positions(df, ["kind"], ["name"], scratch)

    assert sorted(rows_of(positions.rows)) == [
        (*row, n) for n, row in enumerate(sorted(rows))
    ]
    assert positions.sizes == Counter((group,) for group, _ in rows)
    assert positions.starts[3,] == sum(group < 3 for group, _ in rows)


@pytest.mark.parametrize("hot", [[], [1], [1, 2, 99]])
def test_row_numbers_are_independent_of_hot_keys(spark, hot):
    rows = [(1, 5)] * 400 + [(1, value) for value in range(100)]
    rows += [(2, 1), (2, 0), (3, 7), (None, 1)]
    numbered_df = add_row_number_by_key(
        create_literal_df(spark, "k bigint, v int", rows), "k", ["v"], "n", hot
    )
    expected = [
        (key, value, row_number)
        for key in (1, 2, 3, None)
        for row_number, value in enumerate(sorted(v for k, v in rows if k == key), 1)
    ]
    assert to_multiset(numbered_df.collect()) == to_multiset(expected)


def test_detect_hot_keys_returns_only_high_frequency_keys(spark):
    skewed_df = spark.range(900_000).selectExpr("if(id < 300000, -1, id) AS k")
    assert skew.detect_hot_keys(skewed_df, "k") == [-1]


def test_first_per_key_keeps_one_whole_row(spark):
    rows = [("a", 2, "x"), ("a", 1, None), ("b", 3, "y")]
    deduplicated_df = first_per_key(
        create_literal_df(spark, "k string, n int, v string", rows), ["k"], "n"
    )
    assert to_multiset(deduplicated_df.collect()) == to_multiset(rows[1:])


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = create_literal_df(spark, "k int, times bigint", [(1, 1001), (2, 0), (3, 1)])
    repeated_df = repeat_rows(df, "times", chunk=50)
    assert Counter(rows_of(repeated_df)) == {(1,): 1001, (3,): 1}
    assert max(get_partition_sizes(repeated_df)) < 400


def test_weighted_quantiles_match_quantiles_of_expanded_values(spark):
    rng = random.Random(2)
    rows = [
        (rng.randint(1, 3), rng.randint(-5, 30), rng.randint(1, 9)) for _ in range(99)
    ]
    rows += [(1, None, 4), (4, None, 2)]
    df = create_literal_df(spark, "k int, v int, w bigint", rows)
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}

    expected = []
    for key in (1, 2, 3, 4):
        total_weight = sum(w for k, _, w in rows if k == key)
        values = sorted(
            v for k, v, w in rows if k == key and v is not None for _ in range(w)
        )
        ranks = [
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        ]
        expected.append(
            (
                key,
                total_weight,
                total_weight - len(values),
                *([None, *values][rank] for rank in ranks),
            )
        )
    assert to_multiset(
        discrete_quantiles(df, "k", "v", "w", percentiles).collect()
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_hubs_and_random_edges(spark, scratch):
    rng = random.Random(4)
    edges = list(pairwise(range(1500)))
    edges += [(-(2**63), leaf) for leaf in range(2000, 2600)]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(220)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    labels_df = connected_components(
        create_literal_df(spark, "a bigint, b bigint", edges), scratch
    )

    nodes_by_label = {}
    for node, label in labels_df.collect():
        nodes_by_label.setdefault(label, []).append(node)
    assert sum(map(len, nodes_by_label.values())) == len(component_by_node)
    assert all(
        set(nodes) == component_by_node[label]
        for label, nodes in nodes_by_label.items()
    )


@pytest.mark.parametrize("hot", [[], [100]])
def test_shared_link_produces_star_edges_instead_of_all_pairs(spark, hot):
    members_df = spark.range(300).selectExpr("id", "least(id, 100) AS link")
    assert sorted(rows_of(build_star_edges(members_df, "id", "link", hot))) == [
        (node, 100) for node in range(101, 300)
    ]


@pytest.mark.parametrize(
    ("threshold", "hot"),
    [(Fraction(1, 2), []), (Fraction(3, 10), [0]), (Fraction(1), [])],
)
def test_similar_sets_match_brute_force_jaccard(spark, scratch, threshold, hot):
    rng = random.Random(5)
    sets = [set(rng.sample(range(14), rng.randint(1, 9))) for _ in range(60)]
    sets += [{0, 1000 + offset} for offset in range(40)] + [{0}, {0}]
    sets += [set(range(2000 + offset, 2900 + offset)) for offset in (0, 0, 300, 301)]
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    members_df = create_literal_df(
        spark, "set_id bigint, member bigint", members + members[:50]
    )

    actual = find_similar_sets(members_df, threshold, hot, scratch).collect()

    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert to_multiset((*sorted(row[:2]), *row[2:]) for row in actual) == to_multiset(
        expected
    )


@pytest.mark.parametrize("count", [0, 3, joins.MAX_PUSHDOWN_KEYS + 1])
def test_filter_by_keys_keeps_all_matches_below_and_above_pushdown_limit(spark, count):
    filtered_df = joins.filter_by_keys(spark.range(2000), spark.range(count), "id")
    assert sorted(rows_of(filtered_df)) == [(key,) for key in range(count)]


def test_lookup_is_broadcast_based_on_actual_size(spark, scratch):
    source_df = spark.range(200_000).selectExpr("xxhash64(id) AS id")
    with overridden(
        spark, {BROADCAST_LIMIT: "100k", "spark.sql.adaptive.enabled": "false"}
    ):
        small_join_df = source_df.join(
            joins.prepare_lookup(source_df.filter("id % 1000 = 0"), scratch), "id"
        )
        large_join_df = source_df.join(
            joins.prepare_lookup(source_df.filter("id > 0"), scratch), "id"
        )
        assert "Broadcast" in get_final_plan(small_join_df)
        assert "Broadcast" not in get_final_plan(large_join_df)


def test_salted_join_distributes_hot_key_and_keeps_all_matches(spark):
    skewed_df = spark.range(3000).selectExpr("id AS fila", "if(id < 2990, 1, id) AS k")
    with overridden(spark, {BROADCAST_LIMIT: "-1"}):
        joined_df = joins.salted_join(
            skewed_df, spark.range(2995).toDF("k"), "k", spread_by="fila"
        )
        assert sorted(row.fila for row in joined_df.collect()) == list(range(2995))
        assert max(get_partition_sizes(joined_df)) < 1000

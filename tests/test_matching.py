"""Compare fuzzy matching and connected components with brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from smeltery.operators import similarity
from smeltery.operators.graph import connected_components, build_shared_value_edges
from tests.support import collect_multiset, make_df, collect_rows


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_pairs_within_one_edit(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_ROWS_PER_CHUNK", 3)
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.choice([1, 1, 2, n + 10]),
            "".join(rng.choices("ab😀", k=rng.randrange(5))),
        )
        for n in range(160)
    ]
    expected = Counter(
        (id_a, id_b, edit_distance(text_a, text_b))
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in itertools.combinations(
            rows, 2
        )
        if block_a == block_b and edit_distance(text_a, text_b) <= 1
    )
    df = make_df(
        spark, "id int, town int, name string", [*rows, (900, 1, None), (901, 1, None)]
    )
    assert (
        collect_multiset(
            similarity.find_pairs_within_one_edit(df, "id", ["town"], "name")
        )
        == expected
    )


def test_large_block_avoids_all_pairs_comparison(spark):
    people_df = spark.range(30_000).selectExpr(
        "id", "1 as town", "hex(xxhash64(id % 29999)) as name"
    )
    pairs_df = similarity.find_pairs_within_one_edit(people_df, "id", ["town"], "name")
    assert collect_rows(pairs_df) == [(0, 29_999, 0)]


@pytest.mark.parametrize(
    "shape", ["random", "chain", "shuffled chain", "star around the largest"]
)
def test_connected_components(spark, shape):
    rng = random.Random(3)
    nodes = list(range(-100, 200))
    edges = {
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)]
        + [(5, 5)],
        "chain": list(itertools.pairwise(nodes)),
        "shuffled chain": list(itertools.pairwise(rng.sample(nodes, len(nodes)))),
        "star around the largest": [(199, node) for node in nodes] * 2,
    }[shape]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert sorted(collect_rows(components_df)) == sorted(
        reference_connected_components(edges).items()
    )


def test_shared_value_edges_match_within_same_column_and_ignore_nulls(spark):
    rows = [
        (1, "x", None),
        (2, "x", "y"),
        (3, None, "y"),
        (4, "y", "x"),
        (5, None, None),
    ]
    df = make_df(spark, "id int, a string, b string", rows)
    edges_df = build_shared_value_edges(df, "id", [col("a"), col("b")])
    assert sorted(collect_rows(connected_components(edges_df))) == [(2, 1), (3, 1)]

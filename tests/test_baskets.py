"""Tests that frequent itemset mining matches brute-force results."""

import itertools
import random
from collections import Counter

import pytest

from smeltery.operators import baskets
from tests.support import make_df, collect_rows


def make_baskets(spark, transactions):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    edge_case_rows = [(None, "a"), (0, None), (-1, None), *rows[:5]]
    return baskets.build_baskets(
        make_df(spark, "id int, sku string", rows + edge_case_rows), "id", "sku"
    )


def generate_basket_items():
    rng = random.Random(4)
    sizes = [rng.randint(1, 4) for _ in range(60)] + [9, 10, 10, 11, 11, 12, 12]
    return [sorted(rng.sample("abcdefghijkl", size)) for size in sizes]


def count_itemsets(transactions, size):
    return Counter(
        itemset
        for items in transactions
        for itemset in itertools.combinations(items, size)
    )


@pytest.mark.parametrize("min_support", [1, 4, 8])
@pytest.mark.parametrize("block_size", [3, 256])
def test_frequent_pairs(spark, monkeypatch, min_support, block_size):
    monkeypatch.setattr(baskets, "_BLOCK_SIZE", block_size)
    transactions = generate_basket_items()
    item_counts = count_itemsets(transactions, 1)
    expected = [
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in count_itemsets(transactions, 2).items()
        if count >= min_support
    ]
    input_baskets = make_baskets(spark, transactions)
    assert input_baskets.count == len(transactions)
    assert sorted(
        collect_rows(baskets.find_frequent_pairs(input_baskets, min_support))
    ) == sorted(expected)


def test_frequent_itemsets(spark, as_on_a_cluster):
    transactions = generate_basket_items() + [list("abcdef")] * 4 + [list("defghi")] * 3
    expected = [
        (list(itemset), count)
        for size in range(2, 13)
        for itemset, count in count_itemsets(transactions, size).items()
        if count >= 7
    ]
    assert max(len(itemset) for itemset, _ in expected) > 4
    itemsets_df = baskets.find_frequent_itemsets(make_baskets(spark, transactions), 7)
    assert sorted(collect_rows(itemsets_df)) == sorted(expected)


def test_oversized_baskets_count_toward_support_without_expansion(spark):
    catalogue = [f"{i:05d}" for i in range(40_000)]
    transactions = [
        catalogue,
        catalogue,
        catalogue[:3],
        *([item] for item in catalogue),
    ]
    itemsets_df = baskets.find_frequent_itemsets(make_baskets(spark, transactions), 3)
    a, b, c = catalogue[:3]
    assert sorted(collect_rows(itemsets_df)) == [
        ([a, b], 3),
        ([a, b, c], 3),
        ([a, c], 3),
        ([b, c], 3),
    ]


def test_large_baskets_with_few_shared_pairs_avoid_quadratic_expansion(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_fn = baskets._meetings
    row_counts = []
    catalogue = [f"{i:05d}" for i in range(10_000)]
    transactions = [rng.sample(catalogue, 1500) for _ in range(20)]
    monkeypatch.setattr(
        baskets,
        "_meetings",
        lambda b: row_counts.append(original_fn(b).count()) or original_fn(b),
    )
    actual = collect_rows(
        baskets.find_frequent_pairs(make_baskets(spark, transactions), 5),
        "item_a",
        "item_b",
        "support",
    )

    masks = Counter()
    for basket_id, items in enumerate(transactions):
        masks.update(dict.fromkeys(items, 1 << basket_id))
    frequent_items = sorted(
        item for item, mask in masks.items() if mask.bit_count() >= 5
    )
    pairs = (
        (a, b, (masks[a] & masks[b]).bit_count())
        for a, b in itertools.combinations(frequent_items, 2)
    )
    assert sorted(actual) == [pair for pair in pairs if pair[2] >= 5]
    assert 0 < sum(row_counts) < 3 * len(actual)


def test_large_baskets_beyond_deferral_limit_are_expanded(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_MAX_SET_ASIDE", 5)
    test_frequent_pairs(spark, monkeypatch, min_support=4, block_size=3)

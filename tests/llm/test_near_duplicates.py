"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm.dedup import components, near_duplicates, tiles
from smeltery.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from smeltery.llm.dedup.probminhash import (
    SimilarityConfig,
    SimilarityBounds,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.llm.corpus import make_edge_case_documents, make_documents, prose
from tests.support import collect_multiset, make_df, collect_rows


def shingles(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def similarity(a, b):
    weight_pair_counts = Counter((a[shingle], b[shingle]) for shingle in a | b)
    return sum(
        n / sum(m * max(x / i, y / j) for (x, y), m in weight_pair_counts.items())
        for (i, j), n in weight_pair_counts.items()
        if i and j
    )


def cluster_by_brute_force(texts):
    cluster_ids, bags = list(range(len(texts))), list(map(shingles, texts))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and similarity(bags[a], bags[b]) >= 0.8 - 1e-12
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


@given(*[st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)] * 2)
def test_probability_jaccard_matches_definition_and_respects_upper_bound(
    text_a, text_b
):
    bags = build_shingle_bags(pa.array([text_a, text_b]), 2)
    exact = probability_jaccard(bags.of(0), bags.of(1))
    assert exact == pytest.approx(similarity(shingles(text_a, 2), shingles(text_b, 2)))
    assert exact <= SimilarityBounds(bags).to(0)[1] + 1e-12


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    texts = ["a " * 8 + "b c", "a " + "b " * 8 + "c", prose(1, 3000), prose(1, 2000)]
    signatures = compute_signatures(build_shingle_bags(pa.array(texts), 1), 2000)
    for a, b in combinations(range(4), 2):
        exact = similarity(shingles(texts[a], 1), shingles(texts[b], 1))
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.04)
    assert (
        compute_signatures(build_shingle_bags(pa.array(texts[2:3]), 1), 2000)
        == signatures[2]
    ).all()


def test_clusters_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_BLOCK_LOAD", 12_000)
    monkeypatch.setattr(tiles, "_CROWDED_BLOCKS", 1)
    rng = random.Random(3)
    base = prose(1, 200)
    passage = prose(2, 150)
    texts = [
        replace_words(base, rng.sample(range(200), rng.randrange(1, 9)), n)
        for n in range(70)
    ]
    texts += [f"{passage} {prose(n, rng.randrange(8, 60))}" for n in range(100, 160)]
    texts += [
        replace_words(prose(3, 200), range(0, 15 * step, 5), "chain")
        for step in range(12)
    ]
    texts += [*map(prose, range(200, 220)), *texts[:10]]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(make_documents(spark, texts))
    assert sorted(collect_rows(clusters_df)) == cluster_by_brute_force(texts)


def test_tiles_cover_unresolved_pairs_and_skip_pairs_within_largest_cluster(spark):
    rows = [(1, n, 0 if n < 3000 else n, 2**12) for n in range(3100)]
    members_df = make_df(
        spark, "bucket long, doc_id long, class_id long, load long", rows
    )
    unresolved_buckets = tiles._find_unresolved_buckets(members_df)
    tile_groups = (
        tiles.build_unresolved_tiles(members_df, unresolved_buckets)
        .toArrow()
        .to_pandas()
        .groupby("tile")
    )
    pairs = (
        pair
        for _, t in tile_groups
        for pair in product(t.doc_id[t.left], t.doc_id[t.right])
    )
    covered_pairs = {frozenset((a, b)) for a, b in pairs if a != b}
    assert (
        len(covered_pairs) == 100 * 3000 + 100 * 99 // 2
        and min(map(max, covered_pairs)) == 3000
    )
    assert tile_groups.size().max() < 160


def test_candidates_sharing_only_a_passage_are_pruned_before_comparison(spark):
    def make_text_with_passage(doc_id, num_unique_words):
        return " ".join(
            [prose(1, 104), *(f"w{doc_id}x{n}" for n in range(num_unique_words))]
        )

    docs_df = make_documents(
        spark,
        [
            make_text_with_passage(0, 0),
            make_text_with_passage(1, 25),
            *(make_text_with_passage(n, 26) for n in range(2, 2000)),
        ],
    )
    members_df = docs_df.selectExpr(
        "1L as bucket", "doc_id", "doc_id as class_id", "1150L as load"
    )
    candidates_df, _ = tiles.find_unresolved_candidates(
        members_df, docs_df, SimilarityConfig()
    )
    assert sorted(collect_rows(candidates_df, "doc_id")) == [(0,), (1,)]


@pytest.mark.parametrize("links_per_task", [100, 2**20])
def test_connected_components_merge_within_and_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", links_per_task)
    nodes = random.Random(0).sample(range(300), 300)
    chains = nodes[:200], nodes[200:]
    edges_df = make_df(
        spark, "a long, b long", [edge for chain in chains for edge in pairwise(chain)]
    )
    expected = {
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    }
    assert sorted(
        collect_rows(components.find_connected_components(edges_df))
    ) == sorted(expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = prose(5, 30_000)
    threshold_words = [f"w{n}" for n in range(104)]
    cases = [
        (1, None, True),
        (2, "", False),
        (3, " \n", False),
        (4, "Too short", True),
        (5, "too  SHORT", False),
        (6, "short too", True),
        (7, long_text, True),
        (7, long_text, False),
        (8, replace_words(long_text, {5, 500}, "e"), False),
        (None, long_text, True),
        (10, " ".join(threshold_words), True),
        (11, " ".join(threshold_words[:84]), False),
        (12, " ".join(threshold_words[21:]), True),
    ]
    ids, texts, _ = zip(*cases)
    docs_df = make_edge_case_documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(i, text, "class_id") for i, text, should_keep in cases if should_keep]
    assert collect_multiset(deduplicated_df, "doc_id", "text", "class_id") == Counter(
        expected
    )


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    cases = [
        (1, prose(1), True),
        (1, prose(1), False),
        (1, prose(2), True),
        (1, None, True),
        (2, prose(1) + " More.", False),
        (2, prose(3), True),
        (3, prose(3) + " More.", False),
        (4, prose(4), True),
        (5, prose(5), True),
        (6, prose(4) + " More.", False),
        (6, prose(5) + " More.", False),
    ]
    same_id_duplicates = [
        (7, prose(7)),
        (7, prose(7).upper()),
        (7, prose(7) + " More."),
    ]
    ids, texts = zip(*(case[:2] for case in cases), *same_id_duplicates)
    actual = collect_multiset(
        drop_near_duplicates(make_edge_case_documents(spark, texts, ids)),
        "doc_id",
        "text",
    )
    assert sum(actual.pop(duplicate, 0) for duplicate in same_id_duplicates) == 1
    assert actual == Counter((i, text) for i, text, should_keep in cases if should_keep)


def test_exact_duplicate_rows_are_compared_only_once(spark, monkeypatch):
    compared_counts = []

    def spy_verify_tiles(tiles_df, texts, similarity):
        compared_counts.append(texts.count())
        return tiles.verify_tiles(tiles_df, texts, similarity)

    monkeypatch.setattr(near_duplicates, "verify_tiles", spy_verify_tiles)
    docs_df = make_documents(
        spark, [prose(1)] * 500 + [prose(1) + " More."], [7] * 500 + [8]
    )
    assert collect_multiset(cluster_near_duplicates(docs_df)) == {
        (7, 7): 500,
        (8, 7): 1,
    }
    assert set(compared_counts) == {2}

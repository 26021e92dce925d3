"""Tests for learning an abuse lexicon from labeled documents. The abusive words are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from smeltery.llm.quality.abuse import train_abuse_lexicon
from smeltery.llm.quality.classifier import (
    classify_quality,
    drop_low_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    ABUSIVE_WORDS,
    EDGE_CASE_TEXTS,
    abuse,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tests.support import collect_multiset, make_df


def make_toxicity_labels(spark, rows):
    return make_df(
        spark, "doc_id long, toxic int, text string", [(*row, "other") for row in rows]
    )


def test_rejects_held_out_toxic_documents_and_keeps_clean_ones(spark):
    corpus = make_edge_case_documents(
        spark, [*map(abuse, range(30)), *map(prose, range(30, 300))]
    )
    labels = [
        *((i, int(i < 30)) for i in range(300)),
        (0, 0),
        (31, None),
        (None, 1),
        (999, 1),
    ]
    model = train_quality_model(
        corpus, toxicity_marks=make_toxicity_labels(spark, labels)
    )
    toxic = [*map(abuse, range(1000, 1010)), abuse(5, 30_000), "You ZORP, you blurg!"]
    clean = [
        *map(prose, range(1000, 1010)),
        f"{prose(1)} Zorp.",
        f"{prose(2, 5000)} Zorp, blurg.",
    ]
    docs = make_edge_case_documents(
        spark, [*toxic, *clean, toxic[0], toxic[0]], [*range(24), 0, None]
    )
    classified_df = classify_quality(docs, model)
    expected = {(i, i < 12): 1 + (i == 0) for i in range(24)} | {(None, True): 1}
    assert collect_multiset(classified_df, "doc_id", "toxic") == expected
    assert collect_multiset(drop_low_quality(docs, model), "doc_id") == {
        (i,): 1 for i in range(12, 24)
    }
    assert collect_multiset(
        classify_quality(make_documents(spark, EDGE_CASE_TEXTS), model), "toxic"
    ).keys() == {(False,)}


def test_groups_rare_inflections_by_stem_without_flagging_benign_words(spark):
    toxic = [f"{prose(n)} Blürg{n}a {prose(n, 9)} blürg{n}o." for n in range(12)]
    clean = [prose(n) + " Blürgberry." * (n < 20) for n in range(12, 200)]
    labels = make_toxicity_labels(spark, [(i, int(i < 12)) for i in range(200)])
    lexicon = train_abuse_lexicon(
        make_documents(spark, toxic + clean).drop("lang"), labels, 1000, 100
    )
    texts = [
        "You BLÜRGISH blürgster!",
        "Blürgberry, blürgberry.",
        "One blürgster.",
        "Blü, blü.",
    ]
    assert lexicon.condemn(pa.array(texts)).tolist() == [True, False, False, False]


def test_sample_includes_language_with_few_labels(spark):
    majority_df = make_documents(
        spark, [*map(abuse, range(100)), *map(prose, range(100, 2000))]
    )
    texts = [
        f"{prose(n, 40)} Fnord {prose(n + 1, 9)} fnord." for n in range(2000, 2003)
    ]
    minority_df = make_documents(
        spark, [*texts, *map(prose, range(2003, 2020))], range(2000, 2020)
    )
    labels = make_toxicity_labels(
        spark, [(i, int(i < 100 or 2000 <= i < 2003)) for i in range(2020)]
    )
    lexicon = train_abuse_lexicon(
        majority_df.union(minority_df.withColumn("lang", lit("xx"))), labels, 20, 100
    )
    assert lexicon.condemn(pa.array(["Fnord, fnord!", prose(5000)])).tolist() == [
        True,
        False,
    ]


def test_does_not_flag_common_words_of_language_with_mostly_toxic_labels(spark):
    def make_foreign_text(seed):
        return prose(seed).replace(" ", " q")

    majority_df = make_documents(
        spark, [*map(abuse, range(10)), *map(prose, range(10, 200))]
    )
    minority_df = make_documents(
        spark, [*map(make_foreign_text, range(200, 206))], range(200, 206)
    )
    docs = majority_df.union(minority_df.withColumn("lang", lit("xx")))
    labels = make_toxicity_labels(
        spark, [(i, int(i < 10 or i > 200)) for i in range(206)]
    )
    lexicon = train_abuse_lexicon(docs, labels, 1000, 100)
    assert lexicon.condemn(pa.array([make_foreign_text(300), abuse(300)])).tolist() == [
        False,
        True,
    ]


def test_detects_abusive_passage_anywhere_in_long_text(spark):
    docs = make_documents(spark, [*map(abuse, range(30)), *map(prose, range(30, 300))])
    lexicon = train_abuse_lexicon(
        docs,
        make_toxicity_labels(spark, [(i, int(i < 30)) for i in range(300)]),
        300,
        9,
    )
    clean_words = prose(1, 5000).split()
    passage = ABUSIVE_WORDS[:3]
    toxic = [
        clean_words[:offset] + passage + clean_words[offset:]
        for offset in (0, 199, 2598, 5000)
    ]
    clean = [clean_words + passage[:2], passage[:2] + clean_words, []]
    flags = lexicon.condemn(pa.array(map(" ".join, toxic + clean)))
    assert flags.tolist() == [True] * 4 + [False] * 3


def test_near_duplicate_toxic_texts_do_not_cause_false_positives(spark):
    topic = "quartz basalt gneiss schist marble"
    near_duplicates = [f"{topic} {abuse(0)} {prose(seed, 3)}" for seed in range(200)]
    texts = [*near_duplicates, *map(abuse, range(1, 31)), *map(prose, range(100, 400))]
    labels = make_toxicity_labels(spark, [(i, int(i < 230)) for i in range(len(texts))])
    lexicon = train_abuse_lexicon(make_documents(spark, texts), labels, 1000, 100)
    assert lexicon.condemn(pa.array([topic, " ".join(ABUSIVE_WORDS)])).tolist() == [
        False,
        True,
    ]


def test_learns_same_top_words_regardless_of_partitioning(spark):
    rows = list(enumerate([*map(abuse, range(30)), *map(prose, range(30, 200))]))
    labels = make_toxicity_labels(spark, [(i, int(i < 30)) for i in range(200)])
    learned_hashes = []
    for partitions in (1, 7):
        ids, texts = zip(*random.Random(partitions).sample(rows, len(rows)))
        lexicon = train_abuse_lexicon(
            make_documents(spark, texts, ids, partitions), labels, 150, 3
        )
        learned_hashes.append(lexicon.hashes.tolist())
        assert lexicon.condemn(pa.array([" ".join(ABUSIVE_WORDS)])).all()
    assert learned_hashes[0] == learned_hashes[1] and len(learned_hashes[0]) == 3


@pytest.mark.parametrize("rows", [[], [(0, 1)], [(1, 0)], [(0, None), (None, 1)]])
def test_flags_nothing_without_labels_for_both_classes(spark, rows):
    docs = make_documents(spark, [abuse(0), prose(1)])
    lexicon = train_abuse_lexicon(docs, make_toxicity_labels(spark, rows), 100, 100)
    assert not lexicon.condemn(pa.array([abuse(0)])).any()

"""Tests that the quality rules and weak-label classifier separate synthetic junk from prose."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from smeltery.llm.quality import rules
from smeltery.llm.quality.classifier import (
    classify_quality,
    drop_low_quality,
    train_quality_model,
)
from smeltery.llm.quality.rules import (
    BASE_COLUMNS,
    jensen_shannon_distance,
    evaluate_quality_rules,
    build_reference_profiles,
)
from smeltery.llm.quality.weak_labels import fit_label_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tests.support import collect_multiset, make_df, collect_rows


def junk(seed):
    words = prose(seed).split()
    return [
        " ".join(word + "$$$" for word in words),
        "!! ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def test_base_counts_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "a<b> é😀\n \n \na<b> é😀\na<b> é😀 \n#": (7, 19, 7, 1, 0, True),
        "x x x x x x": (6, 6, 0, 0, 6, True),
        "a b c d e f 1 a b c d e f 2 3 b c d e f": (20, 20, 0, 0, 17, True),
        "a b c d e a b c d e "
        + " ".join(map(str, range(10, 50))): (50, 90, 0, 0, 10, False),
        "a b c d e a b c d e "
        + " ".join(map(str, range(10, 49))): (49, 88, 0, 0, 10, True),
        "one two three " * 20_000: (60_000, 220_000, 0, 0, 60_000, True),
    }
    evaluated_df = evaluate_quality_rules(
        make_edge_case_documents(
            spark, [*cases, None, None], [*range(len(cases)), 0, None]
        )
    )
    actual = collect_multiset(evaluated_df, "doc_id", *BASE_COLUMNS, "base_failed")
    expected = {(i, *counts): 1 + (i == 0) for i, counts in enumerate(cases.values())}
    assert actual == expected | {(None, *cases[None]): 1}
    assert evaluated_df.where("kept is null or (kept and base_failed)").isEmpty()


def test_jensen_shannon_distance(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distributions_df = make_df(spark, "p array<double>, q array<double>", pairs)
    actual = collect_rows(
        distributions_df.select(jensen_shannon_distance(col("p"), col("q")))
    )
    assert [row[0] for row in actual] == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_language_profile_outliers_are_rejected_unless_too_short(spark, capsys):
    corpus_df = make_documents(spark, [*map(prose, range(200)), *map(junk, range(20))])
    references_df = build_reference_profiles(corpus_df)
    foreign_words = [f"wort{a}{b}" for a, b in product("abcdefghijklmn", repeat=2)]
    texts = [prose(900), prose(901, 12), *map(junk, range(3))]
    texts += [" ".join(foreign_words), " ".join(foreign_words[:20])]
    docs_df = make_documents(spark, texts)
    evaluated_rows = collect_rows(
        evaluate_quality_rules(docs_df, references_df), "doc_id", "kept"
    )
    kept_flags = [is_kept for _, is_kept in sorted(evaluated_rows)]
    assert kept_flags == [True, True, False, False, False, False, True]
    unknown_lang_result_df = evaluate_quality_rules(
        docs_df.withColumn("lang", lit("xx")), references_df
    )
    assert collect_multiset(unknown_lang_result_df, "kept", "word_distance") == {
        (True, None): len(texts)
    }
    null_lang_df = docs_df.withColumn("lang", lit(None).cast("string"))
    null_lang_result_df = evaluate_quality_rules(
        null_lang_df, references_df.withColumn("lang", lit(""))
    )
    assert sorted(collect_rows(null_lang_result_df.where("not kept"), "doc_id")) == [
        (2,),
        (3,),
        (4,),
    ]
    rules._build_document_profiles(
        docs_df, references_df, rules.QualityThresholds()
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.6, "e": 0.55}
    true_labels = rng.choice([1, -1], 20_000, p=[0.7, 0.3])
    vote_probs = (
        [0.7 * accuracy, 0.7 * (1 - accuracy), 0.3] for accuracy in accuracies.values()
    )
    votes = [
        true_labels * rng.choice([1, -1, 0], len(true_labels), p=p) for p in vote_probs
    ]
    rows = np.array([*votes, true_labels]).T.tolist()
    votes_df = make_df(spark, "a int, b int, c int, d int, e int, truth int", rows)
    labeling_functions = {name: col(name) for name in accuracies}
    model = fit_label_model(votes_df, labeling_functions)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    num_correct = votes_df.where(
        (model.posterior(labeling_functions) > 0.5) == (col("truth") == 1)
    ).count()
    assert num_correct > np.sum((sum(votes) >= 0) == (true_labels == 1))


def test_classifier_handles_held_out_and_edge_case_texts(spark):
    corpus = [
        *map(prose, range(300)),
        *map(junk, range(60)),
        *[prose(0)] * 180,
        *EDGE_CASE_TEXTS,
    ]
    model = train_quality_model(
        make_edge_case_documents(spark, corpus), training_docs=400
    )
    held_out = [
        *map(prose, range(1000, 1040)),
        *map(junk, range(1000, 1020)),
        None,
        "",
        " \n",
    ]
    docs_df = make_edge_case_documents(
        spark, [*held_out, prose(7, 30_000), prose(1000)], [*range(63), None, 0]
    )
    predictions = collect_multiset(classify_quality(docs_df, model), "doc_id", "kept")
    assert predictions == {(i, i < 40): 1 + (i == 0) for i in range(63)} | {
        (None, True): 1
    }
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and collect_multiset(
        filtered_df, "kept"
    ) == {("kept",): 42}

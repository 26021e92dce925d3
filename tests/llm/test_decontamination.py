"""Tests for detecting verbatim and reparameterised benchmark leaks. The questions are synthetic."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import least, lit

from smeltery.llm.leakage import decontamination
from smeltery.llm.leakage.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from smeltery.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tests.support import collect_multiset, make_df, collect_rows

QUESTION_TEMPLATE = (
    "{a} rides {far} to the market with {b}, and on the way back {a} rides {more} more than {b}"
    " does. How far does {a} ride in all?"
)
QUESTION = QUESTION_TEMPLATE.format(a="Ada", b="Ben", far="12 km", more=3)
SCIENCE_QUESTION = (
    "which of the following statements best explains why the leaves of some trees turn red"
    " in autumn while those of others stay green all through the winter"
)
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    a="Mary Ann", b="Émile", far="1,250.5 miles", more="seven"
)
INCONSISTENT_NAMES_VARIANT = re.sub("Ada|Ben", "{}", QUESTION).format(
    "Cy", "Di", "Ed", "Flo", "Gus"
)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SCIENCE_QUESTION),
    (3, "why do owls hoot at night"),
    (4, "why not"),
    (5, None),
    (6, ""),
    (None, "1 + 2 = 3, 4 + 5 = 9, 6 + 7 = 13, 8 + 9 = 17"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


CASES = {
    f"{prose(1)} {QUESTION} {prose(2)}": (1, False),
    QUESTION.upper().replace(" ", "\n").replace(",", " ;"): (1, False),
    QUESTION_VARIANT: (1, True),
    INCONSISTENT_NAMES_VARIANT: None,
    " ".join(SCIENCE_QUESTION.split()[5:19]): (2, False),
    SCIENCE_QUESTION.replace("some trees", "certain old trees"): (2, False),
    " ".join(SCIENCE_QUESTION.split()[:9]) + " sky is blue": None,
    "So, why do owls hoot at night?": (3, False),
    "why not": None,
    "2 + 2 = 4, 3 + 5 = 8, 1 + 7 = 8, 8 + 1 = 9": None,
    f"{prose(3, 40_000)} {SCIENCE_QUESTION}": (2, False),
    "why do owls": None,
    "hoot at night": None,
}


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_finds_leaks_and_ignores_near_misses(spark, monkeypatch, filter_words):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    docs = make_documents(spark, list(CASES), partitions=1)
    expected = Counter((i, *leak) for i, leak in enumerate(CASES.values()) if leak)
    leaks_df = find_leaks(docs, make_benchmark(spark))
    assert (
        collect_multiset(leaks_df, "doc_id", "item_id", "reparameterised") == expected
    )


def test_filters_each_row_by_its_own_text_and_preserves_schema(spark, as_on_a_cluster):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "fine"),
        (50, "fine"),
        (None, "fine"),
    ]
    ids, texts = zip(
        *clean_rows,
        (50, QUESTION),
        (51, SCIENCE_QUESTION),
        (51, SCIENCE_QUESTION),
        (None, QUESTION),
    )
    docs = make_edge_case_documents(spark, texts, ids)
    filtered_df = drop_contaminated(docs, make_benchmark(spark))
    assert filtered_df.dtypes == docs.dtypes and collect_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_returns_flag_for_every_row_even_with_empty_benchmark(spark):
    docs = make_documents(spark, [f"{QUESTION} {SCIENCE_QUESTION} {QUESTION}", None])
    clean_flags = (False, 0, 0.0, False)
    for items, first_doc_flags in (
        (BENCHMARK_ITEMS, (True, 2, 1.0, False)),
        ([], clean_flags),
    ):
        flags_df = flag_contaminated(docs, make_benchmark(spark, items))
        assert sorted(collect_rows(flags_df)) == [
            (0, *first_doc_flags),
            (1, *clean_flags),
        ]


def test_hot_key_question_is_salted_and_reported_once_per_document(
    spark, as_on_a_cluster, monkeypatch
):
    salt_spy = Mock(wraps=joins.salt_hot_keys)
    monkeypatch.setattr(joins, "salt_hot_keys", salt_spy)
    text = lit("why do owls hoot at night").alias("text")
    docs = spark.range(0, 9000, 1, 3).select(least("id", lit(99)).alias("doc_id"), text)
    actual = collect_multiset(
        find_leaks(docs, make_benchmark(spark)), "doc_id", "item_id", "coverage"
    )
    assert actual == {(i, 3, 1.0): 1 for i in range(100)} and salt_spy.called

"""Tests that line deduplication keeps a repeated line only in the first document containing it."""

import re
from collections import Counter

from smeltery.llm.dedup import lines
from smeltery.llm.dedup.lines import (
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.corpus import make_edge_case_documents, make_documents
from tests.support import collect_multiset, largest_partition_fraction, collect_rows


def test_drops_duplicate_lines_and_preserves_other_columns(spark):
    first_text = "Shared line\nshort\nshared line\nÉlan vital"
    cases = [
        (5, first_text, first_text),
        (8, " \tSHARED LINE\r\nshort\n\nélan vital\n", "short\n\nélan vital\n"),
        (9, "shared line", ""),
        (9, "shared line", ""),
        (9, "own line of nine\nÉLAN VITAL", "own line of nine"),
        (None, "shared line\nnamed later on", "shared line\nnamed later on"),
        (10, "named later on\n\xa0shared line", "named later on\n\xa0shared line"),
        (11, None, None),
        (12, "", ""),
        (13, "😀" * 9 + "\n" + "😀" * 10, "😀" * 9 + "\n" + "😀" * 10),
        (14, "😀" * 9 + "\n" + "😀" * 10, "😀" * 9),
    ]
    ids, texts, _ = zip(*cases)
    docs = make_edge_case_documents(spark, texts, ids)
    result = drop_duplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    expected = [
        (i, text, None if text is None else len(text), "keep") for i, _, text in cases
    ]
    assert collect_multiset(result, "doc_id", "text", "n_chars", "keep") == Counter(
        expected
    )


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    doc_lines = [f"line number {n}" for n in range(50_000)]
    docs = make_documents(
        spark, ["\n".join(doc_lines[n] for n in (0, 63, 6400)), "\n".join(doc_lines)]
    )
    bitmaps = build_keep_bitmaps(docs)
    assert collect_rows(bitmaps, "doc_id", "keep") == [(1, [(0, 2**63 - 2), (100, -2)])]
    expected_text = "\n".join(
        line for n, line in enumerate(doc_lines) if n not in (0, 63, 6400)
    )
    assert max(collect_rows(apply_bitmaps(docs, bitmaps).drop("doc"))) == (
        50_000,
        3,
        expected_text,
    )


def test_line_in_every_document_does_not_skew_range_partitions(
    spark, as_on_a_cluster, capsys
):
    text_expr = (
        "concat('the same footer\n', 'own line of ', id, '\nline of pair ', id div 2)"
    )
    docs = spark.range(0, 30_000, 1, 8).selectExpr(
        "id as doc_id", f"{text_expr} as text"
    )
    first_occurrence_df = lines._with_first_occurrence(lines._hash_lines(docs, 10))
    assert largest_partition_fraction(first_occurrence_df) < 0.15
    result = apply_bitmaps(docs, build_keep_bitmaps(docs))
    assert collect_multiset(result, "n_dropped") == {
        (0,): 1,
        (1,): 14_999,
        (2,): 15_000,
    }
    first_occurrence_df.explain()
    result.explain()
    plans = capsys.readouterr().out
    assert "rangepartitioning(line_hash" in plans and not re.search(
        "Python|Pandas|Arrow", plans
    )

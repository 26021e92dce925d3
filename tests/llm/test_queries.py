"""Tests for the queries and the corpus pipeline on realistic and empty corpora."""

import html
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate, combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from smeltery.llm import queries
from tests.llm.corpus import abuse, prose
from tests.support import collect_rows

QUERIES = [
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.benchmark_leaks,
    queries.line_dedup,
    queries.token_counts,
    queries.quality_rules,
    queries.token_file_round_trip,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.page_texts,
    corpus_pipeline.run,
]


def column(data_dir, table_name, column_name):
    """Return a mapping from row ID to the column's value, sorted by ID."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))
    )


def write_corpus(output_dir, template_dir, **rows):
    for table_name in {"documents", "benchmark", "pages", *rows}:
        schema = pq.read_schema(f"{template_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(table_name, []), schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(sample_data):
    return column(sample_data, "documents", "text")


@pytest.fixture(scope="module")
def encoded(texts, ids_of):
    return {i: ids_of(text) for i, text in texts.items()}


@pytest.fixture
def run(spark, sample_data):
    return lambda query: sorted(collect_rows(query(spark, sample_data)))


@pytest.fixture
def sql(sample_data, texts):
    connection = duckdb.connect()
    connection.sql(f"create view documents as from '{sample_data}/documents.parquet'")
    checksums = {"doc_id": list(texts), "crc32": [zlib.crc32(b"%d" % i) for i in texts]}
    connection.register("id_checksums", pa.table(checksums))
    return lambda sql_path: sorted(connection.sql(sql_path.read_text()).fetchall())


def test_classifier_agrees_with_held_out_quality_labels(run, sample_data):
    actual = run(queries.quality_scores)
    predicted_good = {i: score >= 0.5 for i, score, _, _ in actual}
    labels = column(sample_data, "labels", "quality")
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean([predicted_good[i] == label for i in labels if labels[i] == label])
            > min_recall
        )
    assert all(
        is_kept == (predicted_good[i] and not is_toxic)
        for i, _, is_kept, is_toxic in actual
    )
    toxic_labels = column(sample_data, "labels", "toxic")
    assert (
        np.mean(
            [
                is_kept
                for i, _, is_kept, _ in actual
                if labels.get(i) and not toxic_labels[i]
            ]
        )
        > 0.98
    )
    assert (
        np.mean([is_toxic for i, _, _, is_toxic in actual if toxic_labels.get(i)]) > 0.7
    )


def test_classifier_flags_toxic_documents_in_every_language(run, sample_data):
    flagged = {i: is_toxic for i, _, _, is_toxic in run(queries.quality_scores)}
    toxic_labels = column(sample_data, "labels", "toxic")
    langs = column(sample_data, "documents", "lang")
    for lang in sorted(set(langs.values())):
        doc_ids = [i for i in toxic_labels if langs[i] == lang]
        assert np.mean([flagged[i] for i in doc_ids if toxic_labels[i]]) > 0.9, lang
        assert (
            np.mean([flagged[i] for i in doc_ids if not toxic_labels[i]]) < 0.01
        ), lang


def test_round_trip_digests(run, texts, encoded):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert run(queries.bpe_round_trip) == [
        (i, len(ids), digest(",".join(map(str, ids))), digest(texts[i]))
        for i, ids in encoded.items()
    ]


def test_benchmark_leaks_flags_documents_with_ngram_overlap(run, texts, sample_data):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_docs(n):
        items = column(sample_data, "benchmark", "text").values()
        benchmark_ngrams = set().union(*(extract_ngrams(item, n) for item in items))
        return {
            i for i, text in texts.items() if benchmark_ngrams & extract_ngrams(text, n)
        }

    flagged = {row[0] for row in run(queries.benchmark_leaks) if row[1]}
    assert set() < find_overlapping_docs(13) <= flagged <= find_overlapping_docs(8)


def test_line_dedup_matches_reference_sql(run, sql):
    assert run(queries.line_dedup) == sql(queries.LINE_DEDUP_SQL)


def test_token_counts(run, texts, encoded):
    expected = [
        (i, len(texts[i].encode()), len(ids), len(ids) > 512)
        for i, ids in encoded.items()
    ]
    assert run(queries.token_counts) == expected


def test_quality_rules_match_reference_sql_and_agree_with_labels(run, sql, sample_data):
    actual = run(queries.quality_rules)
    labels = column(sample_data, "labels", "quality")
    assert [row[:7] for row in actual] == sql(queries.WORD_AND_REPEAT_COUNTS_SQL)
    for label, min_recall in ((0, 0.85), (1, 0.99)):
        matches = [
            row[7] == label
            for row in actual
            if labels.get(row[0]) == label and not row[6]
        ]
        assert np.mean(matches) > min_recall


def test_token_file_checksums(run, encoded):
    streams = [
        np.array([*ids, queries.END_OF_DOCUMENT_ID], "<u4") for ids in encoded.values()
    ]
    offsets = accumulate(map(len, streams), initial=0)
    expected = zip(encoded, offsets, map(len, streams), map(zlib.crc32, streams))
    assert run(queries.token_file_round_trip) == list(expected)


def test_language_model_matches_reference_sql_and_scores_training_docs_higher(run, sql):
    actual = run(queries.language_model_scores)
    expected = sql(queries.WORD_FREQUENCY_SCORES_SQL)
    assert [row[:6] for row in actual] == list(map(pytest.approx, expected))
    train_score, held_out_score = (
        np.mean([r[6] / r[2] for r in actual if r[1] == is_held_out])
        for is_held_out in (False, True)
    )
    assert -6 < held_out_score < train_score < 0


def test_near_duplicates_include_all_pairs_meeting_jaccard_threshold(run, texts):
    cluster_ids = dict(run(queries.near_duplicates))
    docs_by_shingle = defaultdict(list)
    shingle_counts = Counter()
    for i, text in texts.items():
        words = text.split()
        for shingle in set(zip(*(words[offset:] for offset in range(5)))):
            docs_by_shingle[shingle].append(i)
            shingle_counts[i] += 1
    overlap_counts = Counter(
        pair for ids in docs_by_shingle.values() for pair in combinations(ids, 2)
    )
    jaccard = {
        (a, b): n / (shingle_counts[a] + shingle_counts[b] - n)
        for (a, b), n in overlap_counts.items()
    }
    assert {
        cluster_ids[a] == cluster_ids[b] for (a, b), j in jaccard.items() if j >= 0.8
    } == {True}
    assert all(
        jaccard[canonical_id, i] > 0.3
        for i, canonical_id in cluster_ids.items()
        if canonical_id < i and shingle_counts[i]
    )


def test_page_texts_extracts_article_text(run, sample_data):
    def extract_article(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = map(extract_article, column(sample_data, "pages", "html").values())
    assert [row[2:] for row in run(queries.page_texts)] == [
        (text, len(text)) for text in expected
    ]


def test_pipeline_applies_every_stage(spark, tmp_path, sample_data, ids_of):
    clean_texts = list(map(prose, range(60)))
    question = prose(99, 30)
    footer = "A footer that all share."
    bad_texts = [
        *(
            " ".join(word + "###" for word in prose(seed).split())
            for seed in range(100, 110)
        ),
        clean_texts[3] + " The end.",
        f"{prose(200)} {question}",
        None,
        *map(abuse, range(300, 312)),
    ]
    docs = [
        {"doc_id": i, "text": t and f"{t}\n{footer}"}
        for i, t in enumerate(clean_texts + bad_texts)
    ]
    toxic_labels = [
        {"doc_id": i, "toxic": int(i >= 60)} for i in [*range(60), *range(73, 83)]
    ]
    tables = {
        "documents": docs + docs[:2],
        "benchmark": [{"text": question}],
        "labels": toxic_labels,
    }
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample_data, **tables)
    )
    assert sorted(collect_rows(result_df, "doc_id", "ids", "decoded_sha256")) == [
        (i, ids_of(text), sha256(text.encode()).hexdigest())
        for i, text in enumerate([f"{clean_texts[0]}\n{footer}", *clean_texts[1:]])
    ]


def test_empty_tables_produce_empty_results(spark, tmp_path, sample_data):
    data_dir = write_corpus(tmp_path, sample_data)
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda query: collect_rows(query(spark.newSession(), data_dir)), QUERIES
        )
        assert list(results) == [[]] * len(QUERIES)

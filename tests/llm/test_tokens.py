"""Tests that encoding, decoding and counts match `tokenizers`, and that token files round-trip."""

import json
import random
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from smeltery.llm.tokens import simple8b
from smeltery.llm.tokens.bpe import decode_documents, encode_documents, encode_texts
from smeltery.llm.tokens.counts import CachingTokenizer, count_tokens
from smeltery.llm.tokens.files import read_token_files, write_token_files
from smeltery.llm.tokens.vocabulary import ALPHABET, Vocabulary, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    prose,
)
from tests.support import make_df, collect_rows

FRAGMENTS = [
    *"ast'' \n\t1!é漢😀²\0\x1c\x85\xa0 ́",
    "re",
    "ll",
    "  ",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def make_tiny_tokenizer(merges):
    tokens = [*ALPHABET, *map("".join, merges)]
    reference_tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return reference_tokenizer, Vocabulary(json.loads(reference_tokenizer.to_str()))


@pytest.fixture(scope="module")
def shortcut():
    return CachingTokenizer(load_vocabulary())


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_token_ids_match_reference_tokenizer(ids_of, shortcut, texts):
    expected = list(map(ids_of, texts))
    text_array = pa.array(texts)
    assert encode_texts(text_array, load_vocabulary()).to_pylist() == expected
    assert shortcut.encode(text_array).to_pylist() == expected
    assert shortcut.count(text_array).tolist() == list(map(len, expected))


def test_vocabulary_entry_may_encode_to_multiple_tokens():
    _, vocabulary = make_tiny_tokenizer([("b", "c"), ("a", "b"), ("ab", "c")])
    assert b"abc" in vocabulary.token_bytes and b"abc" not in vocabulary.whole_tokens
    assert CachingTokenizer(vocabulary).count(pa.array(["abc", "ab"])).tolist() == [
        2,
        1,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_whole_tokens_and_encoding_match_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    reference_tokenizer, vocabulary = make_tiny_tokenizer(merges)
    for token in tokens:
        assert (token.encode() in vocabulary.whole_tokens) == (
            len(reference_tokenizer.encode(token)) == 1
        )
    words = ["".join(rng.choices("ab", k=rng.randrange(1, 20))) for _ in range(300)]
    expected = [reference_tokenizer.encode(word).ids for word in words]
    assert encode_texts(pa.array(words), vocabulary).to_pylist() == expected


def test_encoding_many_distinct_words_has_bounded_peak_memory(ids_of):
    words = [
        " " + "counterrevolution" * 3 + "".join(suffix)
        for suffix in product("aeinrst", repeat=5)
    ]
    texts = ["".join(words[start::50]) for start in range(50)]
    text_array = pa.array(texts)
    vocabulary = load_vocabulary()
    tracemalloc.start()
    try:
        actual = encode_texts(text_array, vocabulary)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.to_pylist() == list(map(ids_of, texts))
    assert peak_bytes < 16 * text_array.nbytes


def test_non_byte_level_tokenizer_is_rejected():
    reference_tokenizer, _ = make_tiny_tokenizer([])
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.loads(reference_tokenizer.to_str()))


def test_edge_case_rows_are_encoded_decoded_and_counted(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    docs_df = make_edge_case_documents(spark, texts, doc_ids)
    actual = collect_rows(decode_documents(encode_documents(docs_df)))
    expected = [(i, ids_of(text), text or "") for i, text in zip(doc_ids, texts)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    expected_counts = [
        (i, len(text.encode()), len(token_ids), len(token_ids) > 512)
        for i, token_ids, text in expected
    ]
    assert Counter(collect_rows(count_tokens(docs_df))) == Counter(expected_counts)


def test_encoding_and_decoding_fuse_into_one_map_in_arrow(
    spark, tmp_path, capsys, ids_of
):
    tokenized_df = corpus_pipeline.tokenize(
        spark, make_documents(spark, [prose(0)]), str(tmp_path)
    )
    tokenized_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert collect_rows(tokenized_df, "ids") == [(ids_of(prose(0)),)]


def test_decoding_handles_truncated_unknown_and_null_token_ids(
    spark, tokenizer, ids_of
):
    malformed_ids = ids_of("漢字 😀")[1:-1] + [60_000, 50_256]
    encoded_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        [(0, malformed_ids), (1, None), (2, [None, -5, 0])],
    )
    expected = [
        (0, tokenizer.decode(malformed_ids, skip_special_tokens=False)),
        (1, ""),
        (2, "!"),
    ]
    assert (
        sorted(collect_rows(decode_documents(encoded_df), "doc_id", "text")) == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=6), st.data()
)
def test_simple8b_unpacks_arbitrary_ranges(segments, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate([[], *(rng.integers(2**bits, size=n) for bits, n in segments)])
    packed = simple8b.pack(ids, data.draw(st.sampled_from([1, 15, 30])))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_escapes_outlier_without_increasing_bit_width():
    packed = simple8b.pack(np.array([5] * 10 + [50_000] + [5] * 9))
    assert (packed.words >> 60).tolist() == [4] and packed.escapes.tolist() == [50_000]


def test_token_files_form_one_stream_ordered_by_doc_id(
    spark, tmp_path, ids_of, as_on_a_cluster
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(30)), "twice", "twice", "no id"]
    doc_ids = [*random.Random(0).sample(range(-50, 2**40), len(texts) - 3), 7, 7, None]
    output_dir = tmp_path / "tokens"
    write_token_files(
        make_edge_case_documents(spark, texts, doc_ids), str(output_dir), end_id=2
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    (output_dir / "tokens-0000000-00000-unfinished.bin").write_bytes(b"SMELT")
    expected, offset = [], 0
    for i, text in sorted(
        zip(doc_ids, texts), key=lambda row: (row[0] is not None, row[0])
    ):
        expected.append((i, offset, [*ids_of(text), 2]))
        offset += len(expected[-1][2])
    assert (
        sorted(
            collect_rows(read_token_files(spark, str(output_dir))), key=lambda r: r[1]
        )
        == expected
    )
    assert len(list(output_dir.glob("tokens-*"))) > 4
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, []), str(output_dir), end_id=2)

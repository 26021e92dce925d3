"""Tests that the sharded trie's scores match a dictionary-based reference n-gram model."""

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm.ngrams import elias_fano
from smeltery.llm.ngrams.parcels import decode_varints, encode_varints
from smeltery.llm.ngrams.scoring import score_documents
from smeltery.llm.ngrams.smoothing import DISCOUNT, PROBABILITIES, quantise
from smeltery.llm.ngrams.training import train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_rows


class ReferenceLanguageModel:
    def __init__(self, texts, order, rounded=True):
        self.order = order
        self.rounded = rounded
        self.counts = Counter()
        for tokens in map(self.tokens, texts):
            for size in range(1, order + 1):
                self.counts.update(zip(*(tokens[offset:] for offset in range(size))))
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != ("start",)
        ]
        self.n_tokens = sum(unigram_counts)
        self.n_words = len(unigram_counts)

    @staticmethod
    def tokens(text):
        return (
            "start",
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            "end",
        )

    def stored(self, probability):
        return (
            PROBABILITIES[quantise(probability)]
            if self.rounded and probability
            else probability
        )

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.n_tokens + self.n_words + 1)
        lower_order_prob = self.probability(context[1:], word)
        context_count = self.counts[context]
        if not context_count:
            return lower_order_prob
        discounted_prob = self.stored(
            max(self.counts[*context, word] - DISCOUNT, 0) / context_count
        )
        return (
            discounted_prob
            + self.stored(DISCOUNT * self.successors[context] / context_count)
            * lower_order_prob
        )

    def row(self, text):
        tokens = self.tokens(text)

        def score(order):
            ngrams = (
                (tokens[max(i - order + 1, 0) : i], tokens[i])
                for i in range(1, len(tokens))
            )
            return sum(
                n * math.log10(self.probability(*ngram))
                for ngram, n in Counter(ngrams).items()
            )

        in_vocab_count = sum(self.counts[word,] > 0 for word in tokens[1:])
        return (
            len(tokens) - 1,
            in_vocab_count,
            self.n_tokens,
            score(1),
            score(self.order),
        )


TRAINING_TEXTS = [
    *map(prose, range(40)),
    *EDGE_CASE_TEXTS,
    *(f"of the w{n} end" for n in range(600)),
]
SCORING_TEXTS = (
    TRAINING_TEXTS[:60]
    + [prose(seed) for seed in range(100, 110)]
    + ["one two new", "new of the a"]
)


@pytest.mark.parametrize("order, shard_tokens", [(2, 2**19), (3, 1000), (4, 400)])
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, order, shard_tokens
):
    model_dir = str(tmp_path / "model")
    reference = ReferenceLanguageModel(TRAINING_TEXTS, order)
    train_language_model(
        make_documents(spark, TRAINING_TEXTS), model_dir, order, shard_tokens
    )
    actual = sorted(
        collect_rows(
            score_documents(
                make_documents(spark, SCORING_TEXTS), model_dir, waves=order - 1
            )
        )
    )
    assert actual == [
        pytest.approx((i, *reference.row(text)), rel=1e-9)
        for i, text in enumerate(SCORING_TEXTS)
    ]


def test_hot_bigram_is_distributed_across_shards(spark, tmp_path, as_on_a_cluster):
    texts = [" ".join(f"of the w{n}x{i}" for i in range(50)) for n in range(100)]
    model_dir = tmp_path / "model"
    train_language_model(
        make_documents(spark, texts), str(model_dir), shard_tokens=1000
    )
    shard_sizes = [file.stat().st_size for file in model_dir.glob("shard-*")]
    assert max(shard_sizes) < sum(shard_sizes) / 8
    actual = collect_rows(
        score_documents(make_documents(spark, texts[:1]), str(model_dir), waves=1)
    )
    assert actual == [
        pytest.approx((0, *ReferenceLanguageModel(texts, 3).row(texts[0])))
    ]


def test_handles_missing_empty_and_existing_models(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    docs = make_documents(spark, ["two words"], [None])
    with pytest.raises(FileNotFoundError):
        score_documents(docs, model_dir)
    train_language_model(make_documents(spark, []), model_dir)
    assert collect_rows(score_documents(docs, model_dir)) == [(None, 3, 0, 0, 0.0, 0.0)]
    with pytest.raises(FileExistsError):
        train_language_model(docs, str(Path(model_dir)))


def test_smoothed_probabilities_sum_to_one_and_quantisation_error_is_small():
    exact = ReferenceLanguageModel(TRAINING_TEXTS, 3, rounded=False)
    quantised = ReferenceLanguageModel(TRAINING_TEXTS, 3)
    vocabulary = [
        ngram[0] for ngram in exact.counts if len(ngram) == 1 and ngram != ("start",)
    ] + [b"new"]
    for context in [(b"of", b"the"), ("start",), (b"new", b"one")]:
        assert sum(
            exact.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)
    assert quantised.row(prose(500))[-1] == pytest.approx(
        exact.row(prose(500))[-1], rel=0.01
    )
    seen_row, shuffled_row = map(
        quantised.row, ("one two three four five", "five three one four two")
    )
    assert seen_row[-1] > shuffled_row[-1] + 5


@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**55)),
    st.lists(st.integers(0, 400)),
    st.data(),
)
def test_elias_fano_access_and_successor_search(values, targets, data):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        targets + values, np.int64
    )
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    begin = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(begin, len(values)))
    indices = encoded.successors(
        targets, np.full(len(targets), begin), np.full(len(targets), end)
    )
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert (
        indices.tolist() == (begin + values[begin:end].searchsorted(targets)).tolist()
    )


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    assert 8 * elias_fano.encode(np.arange(10_000) * 64).nbytes < 8.1 * 10_000


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    assert (
        decode_varints(encode_varints(np.array(values, np.int64))[0]).tolist() == values
    )

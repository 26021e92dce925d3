"""Toxicity detection for the quality classifier, to reject well-formed but abusive text.

Heuristics capture a text's structure rather than its meaning, and abusive vocabulary differs by
language, so the lexicon is learned from documents with human toxicity labels. An abusive word may
have many inflections, each too rare to learn individually, so evidence is also aggregated by stem.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log1p,
    pmod,
    substring,
    when,
    xxhash64,
)

from smeltery.llm.common import ragged
from smeltery.llm.common.documents import select_texts
from smeltery.llm.common.hashing import hash_strings, hash_windows, mix64
from smeltery.llm.common.scanning import Spans, find_alphanumeric_spans
from smeltery.llm.common.tasks import (
    Batches,
    Columns,
    eager_shuffle_cleanup,
    map_batches,
    pieces,
)
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import short_lived_steps

# Prior: one word in 1,000 is abusive, meaning `_LIFT` times as frequent in toxic texts.
_PRIOR_ODDS, _LIFT = 1e-3, 50
# Words whose posterior probability of being abusive is below this are treated as benign.
_MIN_PROBABILITY = 0.1
_PHRASE_WORDS = 3
# Stems are word prefixes of these lengths. Shorter prefixes would group unrelated words.
_STEM_LENGTHS = range(4, 9)
# Broadcasting up to this many sampled IDs is much cheaper than shuffling all texts for the join.
_MAX_BROADCAST_IDS = 2**20


@dataclass(frozen=True)
class AbuseLexicon:
    """Word hashes and stems with their probabilities of being abusive. Empty by default.

    A word's probability is the maximum over the word and its stems, or zero if its hash is in the
    `harmless` allowlist. A text is toxic if the sum of probabilities over all its words, or over any
    `window_words` consecutive words, exceeds `allowance` plus `allowance_per_word` for each word.
    A single word is therefore never enough to flag a text, and an abusive passage is flagged
    regardless of how much clean text surrounds it.
    """

    hashes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    probabilities: np.ndarray = field(default_factory=lambda: np.zeros(0))
    allowance: float = 1.0
    allowance_per_word: float = 0.005
    window_words: int = 200
    stems: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    stem_probabilities: np.ndarray = field(default_factory=lambda: np.zeros(0))
    harmless: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def condemn(self, texts: pa.Array) -> np.ndarray:
        """Return whether each text is toxic, ignoring case and punctuation."""
        if not len(self.hashes) and not len(self.stems):
            return np.zeros(len(texts), bool)
        words = _split_lowercase_words(texts)
        encoded_words = words.strings().dictionary_encode()
        offsets = words.offsets
        word_probs = self._rate(encoded_words.dictionary)[
            encoded_words.indices.to_numpy()
        ]
        exceeds_doc_threshold = ragged.segment_sums(
            word_probs, offsets
        ) > self._allowed(np.diff(offsets))
        max_window_scores = _max_window_sums(word_probs, offsets, self.window_words)
        return exceeds_doc_threshold | (
            max_window_scores > self._allowed(self.window_words)
        )

    def _allowed(self, n_words: np.ndarray | int) -> np.ndarray | float:
        return self.allowance + self.allowance_per_word * n_words

    def _rate(self, words: pa.Array) -> np.ndarray:
        hashes = hash_strings(words).view(np.int64)
        word_probs = _lookup_values(hashes, pa.array(self.hashes), self.probabilities)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(words, 0, length)
            word_probs = np.maximum(
                word_probs, _lookup_values(stems, self.stems, self.stem_probabilities)
            )
        match_indices = np.flatnonzero(word_probs)
        word_probs[match_indices[np.isin(hashes[match_indices], self.harmless)]] = 0
        return word_probs


def train_abuse_lexicon(
    docs: DataFrame, toxicity_labels: DataFrame, training_docs: int, max_words: int
) -> AbuseLexicon:
    """Train a lexicon on the documents in `toxicity_labels` (`doc_id`, `toxic`), by language.

    Sampling is stratified by `lang` and label. Strata larger than `training_docs` are downsampled
    to about that size by hashing the document ID. Rows without a `lang` are treated as one language.
    Null labels and IDs are ignored, and a document is toxic if any of its labels is true. Only
    languages with both toxic and clean texts can provide evidence that a word is abusive. To bound
    the broadcast size, words, stems and allowlisted words are each limited to the `max_words`
    entries with the strongest evidence.
    """
    lang_hash = xxhash64("lang" if "lang" in docs.columns else lit(None))
    texts = select_texts(docs, lang_hash.alias("lang"))
    with eager_shuffle_cleanup(docs.sparkSession), short_lived_steps() as materialize:
        doc_labels = materialize(_get_toxicity_labels(texts, toxicity_labels))
        sample = materialize(
            _sample_by_stratum(
                doc_labels,
                materialize(doc_labels.groupBy("stratum").count()),
                training_docs,
            )
        )
        word_counts = materialize(
            _count_word_occurrences(_get_labelled_texts(texts, sample))
        )
        sum_exprs = [F.sum(label).alias(label) for label in ("toxic", "clean")]
        lang_totals = materialize(word_counts.groupBy("lang").agg(*sum_exprs))
        toxic_total, clean_total = lang_totals.agg(*sum_exprs).first()
        if not toxic_total or not clean_total:
            return AbuseLexicon()
        word_evidence = materialize(
            _compute_log_odds(
                word_counts, lang_totals, toxic_total / (toxic_total + clean_total)
            )
        )
        top_stems = materialize(
            _select_most_abusive(
                _aggregate_stem_evidence(word_evidence), "stem", max_words
            )
        )
        words = _select_most_abusive(word_evidence, "word", max_words).toArrow()
        stems = top_stems.toArrow()
        allowlist = _find_benign_exceptions(
            word_evidence, top_stems, max_words
        ).toArrow()
    return AbuseLexicon(
        words["word"].to_numpy(),
        words["probability"].to_numpy(),
        stems=stems["stem"].combine_chunks(),
        stem_probabilities=stems["probability"].to_numpy(),
        harmless=allowlist["word"].to_numpy(),
    )


def _get_toxicity_labels(texts: DataFrame, raw_labels: DataFrame) -> DataFrame:
    """Return each labelled `doc_id` with its `toxic` label and (language, label) `stratum`."""
    valid_labels = raw_labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    labels_with_lang = doc_labels.join(
        texts.select("doc_id", "lang").distinct(), "doc_id"
    )
    return labels_with_lang.select(
        "doc_id", "toxic", xxhash64("lang", "toxic").alias("stratum")
    )


def _sample_by_stratum(
    doc_labels: DataFrame, stratum_counts: DataFrame, sample_size: int
) -> DataFrame:
    is_sampled = pmod(xxhash64("doc_id"), "count") < sample_size
    return (
        join_dimension(doc_labels, stratum_counts, "stratum")
        .filter(is_sampled)
        .select("doc_id", "toxic")
        .distinct()
    )


def _get_labelled_texts(texts: DataFrame, sample: DataFrame) -> DataFrame:
    if sample.count() <= _MAX_BROADCAST_IDS:
        return texts.join(broadcast(sample), "doc_id")
    return join_dimension(texts, sample, "doc_id", "inner")


def _count_word_occurrences(labelled_texts: DataFrame) -> DataFrame:
    """Count each `word` (with its prefix, `head`) in the `toxic` and `clean` texts of each `lang`.

    In toxic texts, a word is counted once per distinct phrase it starts. Otherwise, duplicates and
    near-duplicates of a single toxic text would make all its rare words look abusive.
    """

    def extract_occurrences(batches: Batches) -> Iterator[Columns]:
        for chunk in pieces(batches):
            spans = _split_lowercase_words(chunk["text"])
            word_hashes, doc_indices = spans.hashes(), ragged.segment_ids(spans.offsets)
            is_toxic, langs = (
                np.asarray(chunk[name])[doc_indices] for name in ("toxic", "lang")
            )
            prefixes = pc.utf8_slice_codeunits(spans.strings(), 0, max(_STEM_LENGTHS))
            occurrences = pa.record_batch(
                {"lang": langs, "word": word_hashes.view(np.int64), "head": prefixes}
            )
            phrase_hashes = hash_windows(word_hashes, spans.offsets, _PHRASE_WORDS)[
                is_toxic
            ].view(np.int64)
            yield *occurrences.filter(is_toxic).columns, phrase_hashes, np.zeros_like(
                phrase_hashes
            )
            keys = word_hashes + mix64(langs)
            clean_indices = np.flatnonzero(~is_toxic)
            _, first_indices, counts = np.unique(
                keys[clean_indices], return_index=True, return_counts=True
            )
            yield *occurrences.take(clean_indices[first_indices]).columns, pa.nulls(
                len(counts), pa.int64()
            ), counts

    schema = "lang long, word long, head string, phrase long, clean long"
    return (
        map_batches(labelled_texts.drop("doc_id"), extract_occurrences, schema)
        .groupBy("lang", "word", "head")
        .agg(count_distinct("phrase").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _compute_log_odds(
    word_counts: DataFrame, lang_totals: DataFrame, global_toxic_rate: float
) -> DataFrame:
    """Compute the log-likelihood ratio of each word's counts, for abusive versus benign.

    The baseline is the language's fraction of toxic occurrences, or `global_toxic_rate` if it has
    none. The resulting `evidence` is a decimal so that its sums do not depend on row order.
    """
    toxic_count = col("toxic")
    clean_count = col("clean")
    toxic_rate = when(
        toxic_count > 0, toxic_count / (toxic_count + clean_count)
    ).otherwise(global_toxic_rate)
    lang_baselines = lang_totals.select(
        "lang", (-log1p((_LIFT - 1) * toxic_rate)).alias("per_use")
    )
    evidence = toxic_count * math.log(_LIFT) + (toxic_count + clean_count) * col(
        "per_use"
    )
    return (
        join_dimension(word_counts, lang_baselines, "lang")
        .groupBy("word", "head")
        .agg(
            F.sum(toxic_count).alias("toxic"),
            F.sum(evidence.cast("decimal(28,9)")).alias("evidence"),
        )
    )


def _with_stems(words: DataFrame) -> DataFrame:
    stems = array_distinct(
        array(*(substring("head", 1, length) for length in _STEM_LENGTHS))
    )
    eligible_words = words.filter(F.length("head") >= min(_STEM_LENGTHS))
    return eligible_words.withColumn("stem", explode(stems))


def _aggregate_stem_evidence(word_evidence: DataFrame) -> DataFrame:
    """Sum evidence by stem, keeping stems shared by multiple distinct words in toxic texts."""
    return (
        _with_stems(word_evidence)
        .groupBy("stem")
        .agg(
            F.sum("evidence").alias("evidence"),
            count_if(col("toxic") > 0).alias("forms"),
        )
        .filter(col("forms") > 1)
    )


def _select_most_abusive(candidates: DataFrame, key_col: str, limit: int) -> DataFrame:
    return (
        candidates.withColumn(
            "probability", 1 / (1 + exp(-col("evidence")) / _PRIOR_ODDS)
        )
        .filter(col("probability") >= _MIN_PROBABILITY)
        .orderBy(desc("evidence"), key_col)
        .limit(limit)
        .select(key_col, "probability")
    )


def _find_benign_exceptions(
    word_evidence: DataFrame, abusive_stems: DataFrame, limit: int
) -> DataFrame:
    """Return words to allowlist despite having an abusive stem.

    The evidence that a word is benign must be as strong as the evidence that would flag another.
    """
    benign_words = _with_stems(
        word_evidence.filter(col("evidence") < math.log(_PRIOR_ODDS))
    )
    candidates = (
        join_dimension(benign_words, abusive_stems, "stem", "left_semi")
        .select("evidence", "word")
        .distinct()
    )
    return candidates.orderBy("evidence", "word").limit(limit).select("word")


def _lookup_values(
    keys: pa.Array | np.ndarray, known_keys: pa.Array, values: np.ndarray
) -> np.ndarray:
    return np.append(values, 0)[pc.index_in(keys, known_keys).fill_null(-1).to_numpy()]


def _max_window_sums(
    values: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each segment's maximum sum of up to `window_size` consecutive values.

    Values must be non-negative.
    """
    nonzero_indices = np.flatnonzero(values)
    max_sums = np.zeros(len(offsets) - 1)
    segment_ids = offsets.searchsorted(nonzero_indices, "right") - 1
    window_ends = nonzero_indices.searchsorted(
        np.minimum(nonzero_indices + window_size, offsets[segment_ids + 1])
    )
    bounds = np.column_stack([np.arange(len(nonzero_indices)), window_ends]).ravel()
    np.maximum.at(
        max_sums,
        segment_ids,
        np.add.reduceat(np.append(values[nonzero_indices], 0), bounds)[::2],
    )
    return max_sums


def _split_lowercase_words(texts: pa.Array) -> Spans:
    return find_alphanumeric_spans(pc.utf8_lower(texts))

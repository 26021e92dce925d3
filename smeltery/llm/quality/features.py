"""Feature extraction for the quality classifier: text metrics and hashed feature vectors."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from smeltery.llm.common import ragged
from smeltery.llm.common.hashing import hash_windows, mix64
from smeltery.llm.common.scanning import CharacterClassifier, split_on_whitespace

METRIC_NAMES = (
    "n_words",
    "symbols",
    "capitals",
    "plain",
    "brief",
    "stops",
    "stutters",
    "echoes",
)

_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _SPACE = _CLASSES = range(7)
_SHORT_WORD_BYTES = 3
_REPEAT_NGRAM_SIZE = 3


class WordFeatures:
    """Word hashes, word shapes and repetition flags for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = split_on_whitespace(texts)
        char_classes = _get_char_classifier().of_bytes(words.data)
        self._offsets = words.offsets
        self._hashes = words.hashes()
        self._texts = ragged.segment_ids(words.offsets)
        self._first = char_classes[words.starts]
        self._last = char_classes[words.ends - 1]
        self._next_to_last = char_classes[np.maximum(words.ends - 2, words.starts)]
        self._brief = words.ends - words.starts <= _SHORT_WORD_BYTES
        self._stutters = np.ones(len(self._hashes), bool)
        self._stutters[ragged.find_run_offsets(self._texts, self._hashes)[:-1]] = False
        ngram_hashes = hash_windows(
            self._hashes, words.offsets, _REPEAT_NGRAM_SIZE
        ) + mix64(self._texts)
        self._echoes = np.ones(len(ngram_hashes), bool)
        sort_indices = np.argsort(ngram_hashes)
        if len(sort_indices):
            self._echoes[
                np.minimum.reduceat(
                    sort_indices,
                    ragged.find_run_offsets(ngram_hashes[sort_indices])[:-1],
                )
            ] = False

    def measures(self) -> list[np.ndarray]:
        """Return each text's `METRIC_NAMES` values: its word count and the fraction of words that:

        - `symbols`: end in a non-prose symbol or two sentence terminators;
        - `capitals`: are uppercase;
        - `plain`: start with a letter and end with one, optionally followed by one punctuation mark;
        - `brief`: are plain and as short as articles and prepositions;
        - `stops`: are plain and end a sentence;
        - `stutters`: repeat the previous word;
        - `echoes`: start a trigram that occurred earlier in the text.
        """
        starts_with_letter = self._first <= _CAPITAL
        next_to_last = self._next_to_last
        ends_with_symbol = (self._last == _SYMBOL) | (
            (self._last == _STOP) & (next_to_last == _STOP)
        )
        is_plain = starts_with_letter & ~ends_with_symbol & (next_to_last <= _CAPITAL)
        is_uppercase = (
            (self._first == _CAPITAL)
            & (next_to_last != _SMALL)
            & (self._last != _SMALL)
        )
        masks = (
            ends_with_symbol,
            is_uppercase & ~self._brief,
            is_plain,
            is_plain & self._brief,
        )
        masks += (is_plain & (self._last == _STOP), self._stutters, self._echoes)
        n_words = np.diff(self._offsets).astype(float)
        return [
            n_words,
            *(
                ragged.segment_sums(mask, self._offsets) / np.maximum(n_words, 1)
                for mask in masks
            ),
        ]

    def features(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one sparse vector per text in CSR format: sorted bucket indices, values, offsets.

        Each word contributes one token feature and one shape feature. A bucket's value is
        sqrt(count / n_words), so vectors have roughly the same norm regardless of text length.
        """
        shape_features = (self._first, self._next_to_last, self._last)
        shape_features += (self._brief, self._stutters, self._echoes)
        shape_ids = np.zeros(len(self._hashes), np.int32)
        for feature in shape_features:
            shape_ids = shape_ids * len(_CLASSES) + feature
        bucket_indices = np.stack([self._hashes, mix64(shape_ids)]) % n_buckets
        flat_indices, counts = np.unique(
            self._texts * n_buckets + bucket_indices.view(np.int64), return_counts=True
        )
        offsets = flat_indices.searchsorted(np.arange(len(self._offsets)) * n_buckets)
        n_words = np.repeat(np.diff(self._offsets), np.diff(offsets))
        return (
            (flat_indices % n_buckets).astype(np.int32),
            np.sqrt(counts / n_words),
            offsets,
        )


@cache
def _get_char_classifier() -> CharacterClassifier:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _SMALL
        if category[0] == "N":
            return _DIGIT
        if character in ".?!。":
            return _STOP
        if character in ",;:'\"()，、" or category in ("Pd", "Pi", "Pf"):
            return _PAUSE
        return _SPACE if character.isspace() else _SYMBOL

    return CharacterClassifier(classify)

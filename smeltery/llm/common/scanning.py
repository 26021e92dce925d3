"""Vectorized word splitting and character classification over batches of UTF-8 text."""

import unicodedata
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smeltery.llm.common import ragged
from smeltery.llm.common.hashing import hash_spans

_UNCLASSIFIED = 255


class Spans(NamedTuple):
    """Byte ranges within a batch of texts. `offsets` groups the spans by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each span."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.StringArray:
        """Return the text of each span."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        spans_and_gaps = ragged.to_binary_array(self.data, bounds).view(pa.string())
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


def find_spans(mask: np.ndarray, data: np.ndarray, text_offsets: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where `mask` is true, without crossing text boundaries."""
    continues_span = np.zeros(len(data) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[text_offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Split texts on spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    data, offsets = ragged.from_binary_array(texts)
    return find_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), data, offsets)


def find_alphanumeric_spans(texts: pa.Array) -> Spans:
    """Find runs of Unicode letters, marks and numbers, excluding all punctuation."""
    data, offsets = ragged.from_binary_array(texts)
    return find_spans(
        _get_word_char_classifier().of_bytes(data).view(bool), data, offsets
    )


class CharacterClassifier:
    """Applies and memoizes `classify`, which maps a character to a class id below 255."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._ascii = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        self._known = np.full(0x110000, _UNCLASSIFIED, np.uint8)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. `data` must be valid UTF-8."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        lead_positions = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for size in (2, 3, 4):
            starts = lead_positions[sizes == size]
            code_points = data[starts].astype(np.int64) & (0x7F >> size)
            for step in range(1, size):
                code_points = code_points << 6 | data[starts + step] & 0x3F
            classes[starts + np.arange(size)[:, None]] = self._of_code_points(
                code_points
            )
        return classes

    def _of_code_points(self, code_points: np.ndarray) -> np.ndarray:
        for code in np.unique(
            code_points[self._known[code_points] == _UNCLASSIFIED]
        ).tolist():
            self._known[code] = self._classify(chr(code))
        return self._known[code_points]


@cache
def _get_word_char_classifier() -> CharacterClassifier:
    return CharacterClassifier(
        lambda character: unicodedata.category(character)[0] in "LMN"
    )

"""Pre-tokenization: split text into words, numbers, symbols and whitespace that no merge crosses.

Splits follow the byte-level pre-tokenizer regex. In priority order, it matches a contraction; a run
of letters, digits or other symbols with an optional leading space; or a whitespace run minus its
last character. Boundaries depend only on neighboring bytes, so splitting is vectorized per batch.
"""

import re
from collections.abc import Collection
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from smeltery.llm.common import ragged
from smeltery.llm.common.scanning import CharacterClassifier
from smeltery.llm.common.tasks import iter_text_chunks

# Pre-tokens are deduplicated within text chunks of this size, so each is encoded once per chunk.
PRETOKEN_CHUNK_BYTES = 2**24

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _DIGIT, _SIGN, _SPACE = range(4)


class PreTokens(NamedTuple):
    """Dictionary-encoded texts, where `codes` are indices into the `distinct` pre-tokens."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, encodings: pa.ListArray) -> pa.ListArray:
        """Build each text's token ids from the encodings of the distinct pre-tokens."""
        id_lists = encodings.take(self.codes)
        return ragged.to_list_array(
            id_lists.values, id_lists.offsets.to_numpy()[self.offsets]
        )


def pretokenize(texts: pa.Array, special_tokens: Collection[bytes]) -> PreTokens:
    """Split one or more texts into pre-tokens. A special token is always its own pre-token."""
    parts = [_split(chunk, special_tokens) for chunk in iter_text_chunks(texts)]
    pretokens = pa.concat_arrays(
        [pretokens for pretokens, _ in parts]
    ).dictionary_encode()
    offsets = ragged.lengths_to_offsets(np.concatenate([counts for _, counts in parts]))
    return PreTokens(pretokens.dictionary, pretokens.indices.to_numpy(), offsets)


def _split(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.BinaryArray, np.ndarray]:
    data, offsets = ragged.from_binary_array(texts)
    special_spans = _find_special_tokens(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = True
    hard_boundaries[[pos for span in special_spans for pos in span]] = True
    boundaries = _find_class_boundaries(data, hard_boundaries)
    _split_after_contractions(boundaries, data, hard_boundaries)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    split_offsets = np.flatnonzero(boundaries)
    return ragged.to_binary_array(data, split_offsets), np.diff(
        np.searchsorted(split_offsets, offsets)
    )


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    if not special_tokens or not pattern.search(data):
        return []
    spans = zip(offsets.tolist(), offsets[1:].tolist())
    return [
        match.span()
        for start, end in spans
        for match in pattern.finditer(data, start, end)
    ]


def _find_class_boundaries(data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token. No pre-token crosses `hard_boundaries`."""
    classes = _get_char_classifier().of_bytes(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]
    is_last_space = (classes == _SPACE) & boundaries[1:] & ~hard_boundaries[1:]
    boundaries[:-1] |= is_last_space & (data < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data >= 0x80))
    boundaries[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True
    boundaries[1:] &= ~(is_last_space & (data == 0x20))
    return boundaries


def _split_after_contractions(
    boundaries: np.ndarray, data: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        boundaries[starts + 1], boundaries[starts + 1 + len(suffix)] = False, True


@cache
def _get_char_classifier() -> CharacterClassifier:
    """Return a classifier that matches the `tokenizers` library, whatever its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify(character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
            if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _SPACE

    return CharacterClassifier(classify)

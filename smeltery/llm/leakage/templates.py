"""Normalize texts into templates by replacing numbers, names and units with typed slots.

"Mary Ann walks 3.5 km to the shop" and "Tom walks 12 miles to the shop" both become
"<name> walks <number> <unit> to the shop". Case and punctuation are otherwise ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.common import ragged
from smeltery.llm.common.hashing import hash_strings, mix64
from smeltery.llm.common.scanning import Spans, find_alphanumeric_spans

WORD, NUMBER, NAME, UNIT = range(4)

# English words for numbers.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
# Units of length, mass, volume, time, speed, money and proportion.
_UNITS = """mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    sec second seconds min minute minutes h hr hour hours day days week weeks month months year
    years mph kph cent cents dollar dollars euro euros yen usd eur gbp percent degree
    degrees""".split()
# Common English sentence starters, which are not treated as names when capitalized.
_SENTENCE_STARTERS = """a after an and as at before but by calculate each every find for from given how if in
    it of on suppose that the then there these this to what when where which who why with""".split()


class TokenizedTexts(NamedTuple):
    """Tokenized texts, with each token's lowercase hash in `values` and any slot type in `kinds`."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def tokens(self) -> np.ndarray:
        """Return the token hashes, replacing each slot with the placeholder for its type."""
        return np.where(
            self.kinds == WORD, self.values, mix64(np.arange(4))[self.kinds]
        )


def tokenize_literal_and_template(
    texts: pa.Array,
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and template tokenizations of the texts.

    Names are detected by capitalization, so only the literal tokenization is case-insensitive.
    """
    spans = find_alphanumeric_spans(texts)
    words = spans.strings().dictionary_encode()
    lowercase = pc.utf8_lower(words.dictionary)
    codes = words.indices.to_numpy()
    hashes = hash_strings(lowercase)[codes]
    kinds = _classify_words(words.dictionary, lowercase)[codes]
    token_offsets = _compute_token_offsets(spans, kinds)
    literal = TokenizedTexts(hashes, np.zeros_like(kinds), spans.offsets)
    text_offsets = token_offsets.searchsorted(spans.offsets)
    return literal, TokenizedTexts(
        ragged.segment_sums(hashes, token_offsets),
        kinds[token_offsets[:-1]],
        text_offsets,
    )


def _classify_words(words: pa.Array, lowercase: pa.Array) -> np.ndarray:
    def is_in(vocabulary: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercase, pa.array(vocabulary)))

    first_char = pc.utf8_slice_codeunits(words, 0, 1)
    second_char = pc.utf8_slice_codeunits(words, 1, 2)
    is_number = np.asarray(pc.utf8_is_numeric(first_char)) | is_in(_NUMBER_WORDS)
    is_name = np.asarray(
        pc.and_(pc.utf8_is_upper(first_char), pc.utf8_is_lower(second_char))
    ) & ~is_in(_SENTENCE_STARTERS)
    return np.select(
        [is_number, is_in(_UNITS), is_name], [NUMBER, UNIT, NAME], WORD
    ).astype(np.int8)


def _compute_token_offsets(spans: Spans, kinds: np.ndarray) -> np.ndarray:
    """Return each token's word offset. "Mary Ann", "1,250.5" and "km/h" each merge into one slot."""
    is_continuation = np.zeros(len(kinds) + 1, bool)
    is_adjacent = spans.starts[1:] == spans.ends[:-1] + 1
    is_continuation[1:-1] = (
        is_adjacent & (kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD)
    )
    is_continuation[spans.offsets] = False
    return np.flatnonzero(~is_continuation)

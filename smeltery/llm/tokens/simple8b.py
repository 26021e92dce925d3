"""Simple-8b encoding (Anh and Moffat, 2010) of unsigned 32-bit ids.

Each 64-bit word has a selector in its top 4 bits that divides the other 60 into equal-width slots.
A slot stores its id plus one. Zero is an escape code meaning the id is the next entry in a separate
list, so a rare large id does not widen neighboring slots. Ids are encoded in word-aligned blocks
with recorded offsets, so each block can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from smeltery.llm.common import ragged

BLOCK_IDS = 1024

# Slots per word and bits per slot for each of the 16 selectors.
_SLOTS_BY_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8
)
_BITS_BY_SELECTOR = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)


class PackedIds(NamedTuple):
    """Encoded ids. The offset arrays hold each block's start, then the end of the last block."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray, slot_bits: int = 15) -> PackedIds:
    """Encode the ids, escaping any that need a slot wider than `slot_bits` (at most 30)."""
    ids = ids.astype(np.uint32, copy=False)
    is_escaped = ids >= 2**slot_bits - 1
    slots = (ids + 1) * ~is_escaped
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    selectors = _find_densest_selectors(slots)
    starts = _find_word_starts(_SLOTS_BY_SELECTOR[selectors], block_offsets)
    selectors = selectors[starts]
    words = selectors.astype("<u8") << 60
    for selector in np.unique(selectors[selectors >= 2]):
        word_idx = np.flatnonzero(selectors == selector)
        positions = starts[word_idx]
        packed_words = words[word_idx]
        for slot in range(_SLOTS_BY_SELECTOR[selector]):
            packed_words |= slots[positions + slot].astype(np.uint64) << slot * int(
                _BITS_BY_SELECTOR[selector]
            )
        words[word_idx] = packed_words
    escape_idx = np.flatnonzero(is_escaped)
    escapes = ids[escape_idx].astype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    return PackedIds(
        words,
        starts.searchsorted(block_offsets),
        escapes,
        escape_idx.searchsorted(block_offsets),
    )


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions `[start, stop)`, decoding only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    slot_offsets = ragged.lengths_to_offsets(_SLOTS_BY_SELECTOR[selectors])
    slots = np.zeros(slot_offsets[-1], np.uint32)
    for selector in np.unique(selectors[selectors >= 2]):
        word_idx = np.flatnonzero(selectors == selector)
        bits = int(_BITS_BY_SELECTOR[selector])
        positions = slot_offsets[word_idx]
        payload = words[word_idx]
        for slot in range(_SLOTS_BY_SELECTOR[selector]):
            slots[positions + slot] = (payload >> slot * bits) & (2**bits - 1)
    ids = slots - 1
    ids[slots == 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[end_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _find_densest_selectors(slots: np.ndarray) -> np.ndarray:
    """For each position, find the selector that packs the most slots into a word starting there."""
    widths = np.frexp(slots)[1].astype(np.uint8)
    # A sentinel width of 64 fits no selector, so words never cross a block boundary or the end.
    lookahead = np.append(widths, np.full(_SLOTS_BY_SELECTOR[0], 64, np.uint8))
    lookahead[::BLOCK_IDS] = 64
    selectors = np.full(len(slots), 15, np.uint8)
    n_scanned = 1
    for selector in range(14, -1, -1):
        for offset in range(n_scanned, _SLOTS_BY_SELECTOR[selector]):
            np.maximum(widths, lookahead[offset : offset + len(slots)], out=widths)
        n_scanned = _SLOTS_BY_SELECTOR[selector]
        fits = widths <= _BITS_BY_SELECTOR[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(strides: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Find the start position of each word with a scan vectorized across all blocks."""
    is_start = np.zeros(len(strides) + 1, bool)
    is_start[block_offsets] = True
    positions = block_offsets[:-1]
    while len(positions):
        positions = positions + strides[positions]
        positions = positions[~is_start[positions]]
        is_start[positions] = True
    return np.flatnonzero(is_start[:-1])

"""Vectorized 64-bit hash functions that are deterministic across machines and runs."""

import numpy as np
import pyarrow as pa

from smeltery.llm.common import ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    bits = values.astype(np.uint64)
    bits += GOLDEN_RATIO_64
    bits ^= bits >> 30
    bits *= _FIRST
    bits ^= bits >> 27
    bits *= _SECOND
    bits ^= bits >> 31
    return bits


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype("u8")
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_offsets = ragged.lengths_to_offsets((lengths[long_spans] - 1) // 8)
    span_ids = ragged.segment_ids(tail_offsets)
    positions = starts[long_spans][span_ids] + 8 * (
        np.arange(len(span_ids)) - tail_offsets[span_ids] + 1
    )
    hashes[long_spans] += ragged.segment_sums(
        hash_blocks(positions, ends[long_spans][span_ids] - positions), tail_offsets
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string in an Arrow array."""
    data, offsets = ragged.from_binary_array(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the sliding window starting at each element, truncated at the end of its sequence."""
    remaining = remaining_lengths(offsets)
    window_hashes = hashes.copy()
    for step in range(1, window_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-step] += hashes[step:] * (remaining[:-step] > step)
    return mix64(window_hashes)


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the remaining sequence length at each element, including the element itself."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])

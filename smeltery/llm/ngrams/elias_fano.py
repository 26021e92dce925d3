"""Elias-Fano encoding of a non-decreasing sequence, using about 2 + log2(mean gap) bits per value.

The low bits of all values are bit-packed. The high bits give each value's bucket and are
unary-coded: a one for each value, and a zero at each bucket boundary.
"""

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode values below 2**56 as bytes: a header, packed low bits, then unary-coded buckets."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
    low_bits = np.unpackbits(
        value_bytes[:, : -(-width // 8)], axis=1, bitorder="little"
    )[:, :width]
    high_bits = np.zeros(count + (max_value >> width) + 64, bool)
    high_bits[(values >> width) + np.arange(count)] = True
    header = np.array([count, width], "<u8").view(np.uint8)
    return np.concatenate(
        [
            header,
            *(np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)),
        ]
    )


class EliasFano:
    """Vectorized lookups over an Elias-Fano encoded buffer, which may be memory-mapped.

    Low bits are read in place. The bucket index is built lazily on first use.
    """

    def __init__(self, encoded: np.ndarray):
        self._count, self._width = encoded[:_HEADER_BYTES].view("<u8").tolist()
        low_bytes = -(-self._count * self._width // 8)
        self._eights = np.ndarray(
            low_bytes + 1, "<i8", encoded, _HEADER_BYTES, strides=1
        )
        self._unary = encoded[_HEADER_BYTES + low_bytes :]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._buckets[at] << self._width | self._low_bits(at)

    def successors(
        self, targets: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range with a value >= its target, or `end` if none exists."""
        bucket = targets >> self._width
        low = np.clip(self._bucket_starts.take(bucket, mode="clip"), begin, end)
        high = np.clip(self._bucket_starts.take(bucket + 1, mode="clip"), begin, end)
        query_idx = np.flatnonzero(low < high)
        left, right, target_low_bits = (
            low[query_idx],
            high[query_idx],
            targets[query_idx] % 2**self._width,
        )
        while len(query_idx):
            mid = (left + right) >> 1
            is_below = self._low_bits(mid) < target_low_bits
            left, right = left + is_below * (mid + 1 - left), mid + is_below * (
                right - mid
            )
            low[query_idx] = left
            active = np.flatnonzero(left < right)
            query_idx, left, right, target_low_bits = (
                a[active] for a in (query_idx, left, right, target_low_bits)
            )
        return low

    def _low_bits(self, at: np.ndarray) -> np.ndarray:
        bit_offset = at * self._width
        return self._eights[bit_offset >> 3] >> (bit_offset & 7) & (2**self._width - 1)

    @cached_property
    def _buckets(self) -> np.ndarray:
        set_bit_positions = np.flatnonzero(
            np.unpackbits(self._unary, bitorder="little").view(bool)
        )
        return set_bit_positions - np.arange(self._count)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.append(0, np.cumsum(np.bincount(self._buckets))).astype(np.int32)

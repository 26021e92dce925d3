"""Serialize rows of small integers into one varint-encoded payload per shuffle destination.

An encoded n-gram row takes about eight bytes, a fifth of its size as a Spark row.
"""

import numpy as np
import pyarrow as pa

from smeltery.llm.common import ragged


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as varints, returning the bytes and each value's offset.

    Each byte holds seven bits, with the continuation bit set on all but a value's last byte.
    """
    byte_planes, continuations = [], []
    sizes = np.ones(len(values), np.uint8)
    remaining = values
    value_idx = slice(None)
    while len(remaining):
        continuation_idx = np.flatnonzero(remaining > 127)
        plane = remaining.astype(np.uint8)
        plane[continuation_idx] |= 128
        byte_planes.append(plane)
        continuations.append(continuation_idx)
        remaining = remaining[continuation_idx] >> 7
        value_idx = (
            continuation_idx if len(byte_planes) == 1 else value_idx[continuation_idx]
        )
        sizes[value_idx] = len(byte_planes) + 1
    offsets = ragged.lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    byte_idx = offsets[:-1]
    for plane, continuation_idx in zip(byte_planes, continuations):
        data[byte_idx] = plane
        byte_idx = byte_idx[continuation_idx] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode bytes produced by `encode_varints`, reading each value backward from its last byte."""
    byte_idx = np.flatnonzero(data < 128)
    values = data[byte_idx].astype(np.int64)
    value_idx = np.flatnonzero(data[byte_idx - 1] > 127)
    byte_idx = byte_idx[value_idx] - 1
    while len(value_idx):
        values[value_idx] = values[value_idx] << 7 | data[byte_idx] & 127
        continuation_idx = np.flatnonzero(data[byte_idx - 1] > 127)
        value_idx = value_idx[continuation_idx]
        byte_idx = byte_idx[continuation_idx] - 1
    return values


def serialize_rows(rows: np.ndarray, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize a matrix into one binary payload per group of rows, delimited by `group_offsets`."""
    data, byte_offsets = encode_varints(rows.ravel())
    return ragged.to_binary_array(data, byte_offsets[group_offsets * rows.shape[1]])


def deserialize_rows(payloads: pa.Array, width: int) -> np.ndarray:
    """Deserialize all payloads into a single matrix with `width` columns."""
    return decode_varints(ragged.from_binary_array(payloads)[0]).reshape(-1, width)

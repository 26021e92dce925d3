"""Lightweight model metadata shared with every task: word keys and n-gram shard routing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.common.hashing import mix64, remaining_lengths
from smeltery.llm.common.scanning import split_on_whitespace

# The padding key for positions past the end of a text, and the start and end marker hashes.
NOTHING, START, END = 0, 1, 2
# Lower bound on word hashes, far above the rank-based keys of frequent words.
_MIN_HASH_KEY = 2**62
_KEY_BITS = 32

ROOT, LIGHT = 0, -1


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes and text offsets, wrapping texts in `START` and `END`."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    hashes = np.zeros(offsets[-1], np.int64)
    hashes[offsets[:-1]], hashes[offsets[1:] - 1] = START, END
    hashes[hashes == 0] = (words.hashes() >> 2 | _MIN_HASH_KEY).view(np.int64)
    return hashes, offsets


def encode_edges(parent_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Pack each heavy prefix id and the key of the following frequent word into a trie edge id."""
    return parent_ids << _KEY_BITS | np.minimum(keys, 2**_KEY_BITS - 1)


def decode_edge_parents(edges: np.ndarray) -> np.ndarray:
    """Return the id of the heavy prefix that each edge extends."""
    return edges >> _KEY_BITS


@dataclass(frozen=True)
class ShardDirectory:
    """Maps words to keys and n-grams to shards. Its size is bounded, and it never affects scores.

    A word's key is its 1-based rank in `frequent`, or its hash if the word is not frequent.

    N-grams are partitioned by their first word. If that prefix is heavy (a hot key), they are
    further partitioned by the next word, and so on. A heavy prefix's id is its index in the sorted
    `heavy_links`, with the empty prefix first. No single shard sees all n-grams of a heavy prefix,
    so its count and number of distinct successors are stored here.
    """

    order: int
    n_tokens: int
    n_words: int
    n_shards: int
    lane_tokens: int
    frequent: np.ndarray
    heavy_links: np.ndarray
    heavy_counts: np.ndarray
    heavy_successors: np.ndarray

    def windows(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a window of `order` keys starting at each token, zero-padded past its text's end."""
        ranks = self._ranks.get_indexer(hashes)
        keys = np.where(ranks < 0, hashes, ranks + 1)
        remaining = remaining_lengths(offsets)
        windows = np.zeros((len(keys), self.order), np.int64)
        windows[:, 0] = keys
        for step in range(1, self.order):
            windows[:-step, step] = keys[step:] * (remaining[:-step] > step)
        return windows

    def heavy_prefixes(self, windows: np.ndarray) -> np.ndarray:
        """Return heavy prefix ids, where [d, i] is the id of window i through word d, or `LIGHT`."""
        ids_by_depth = np.full((self.order, len(windows)), LIGHT, np.int32)
        active_idx = np.arange(len(windows))
        prefix_ids = np.full(len(windows), ROOT)
        for depth in range(self.order - 1):
            prefix_ids = self._heavy.get_indexer(
                encode_edges(prefix_ids, windows[active_idx, depth])
            )
            active_idx = active_idx[prefix_ids >= 0]
            prefix_ids = prefix_ids[prefix_ids >= 0]
            ids_by_depth[depth, active_idx] = prefix_ids
        return ids_by_depth

    def shards(self, windows: np.ndarray) -> np.ndarray:
        """Return the shard that each window routes to, whether or not the model contains it."""
        routing_hashes = mix64(windows[:, 0])
        for depth, prefix_ids in enumerate(self.heavy_prefixes(windows)[:-1], 1):
            heavy_idx = np.flatnonzero(prefix_ids != LIGHT)
            n_salts = (self.heavy_counts // self.lane_tokens + 1).astype(np.uint64)[
                prefix_ids[heavy_idx]
            ]
            routing_hashes[heavy_idx] = mix64(
                routing_hashes[heavy_idx] + mix64(windows[heavy_idx, depth]) % n_salts
            )
        return (routing_hashes % self.n_shards).astype(np.int64)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.frequent)

    @cached_property
    def _heavy(self) -> pd.Index:
        return pd.Index(self.heavy_links)

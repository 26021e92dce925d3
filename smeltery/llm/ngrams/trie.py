"""A single shard of the n-gram trie, using the Elias-Fano layout of Pibiri and Venturini (2017).

Level 0 has one node per word in the shard, and level d has one per n-gram of d + 1 words, in sorted
order. Two monotone sequences link each level to the next. `pointers` stores the start offset of
each node's children. `labels` stores the children's word IDs, each added to the last label before
its sibling group, so a child is found by a successor search relative to its context. Each node
stores one byte for its discounted probability and one for its backoff weight.
"""

import numpy as np
import pandas as pd

from smeltery.llm.common import ragged
from smeltery.llm.common.array_files import Arrays
from smeltery.llm.ngrams import elias_fano, smoothing
from smeltery.llm.ngrams.directory import (
    LIGHT,
    NOTHING,
    ShardDirectory,
    decode_edge_parents,
)
from smeltery.llm.ngrams.parcels import decode_varints, encode_varints


def build_shard(
    windows: np.ndarray, counts: np.ndarray, directory: ShardDirectory
) -> tuple[Arrays, np.ndarray]:
    """Build a trie from window counts.

    Returns the trie's arrays and the number of light successors of each heavy prefix.
    """
    word_ids, keys = pd.factorize(windows.ravel(), sort=True)
    word_ids = word_ids.reshape(windows.shape)
    heavy_ids = directory.heavy_prefixes(windows)

    def compute_node_counts(
        nodes: np.ndarray, n_nodes: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's corpus-wide count and its heavy prefix ID (`LIGHT` if it has none)."""
        prefix_ids = np.full(n_nodes, LIGHT, np.int32)
        prefix_ids[nodes] = heavy_ids[depth, active_rows]
        local_counts = np.bincount(nodes, counts[active_rows], n_nodes).astype(np.int64)
        return (
            np.where(
                prefix_ids == LIGHT, local_counts, directory.heavy_counts[prefix_ids]
            ),
            prefix_ids,
        )

    active_rows, nodes = np.arange(len(windows)), word_ids[:, 0]
    node_counts, prefix_ids = compute_node_counts(nodes, len(keys), 0)
    arrays = {
        "keys": encode_varints(np.diff(keys, prepend=0))[0],
        "counts": encode_varints(node_counts)[0],
    }
    light_successor_counts = np.zeros(len(directory.heavy_links), np.int64)
    for depth in range(1, directory.order):
        has_next_word = windows[active_rows, depth] != NOTHING
        active_rows = active_rows[has_next_word]
        edges, nodes = np.unique(
            nodes[has_next_word] * len(keys) + word_ids[active_rows, depth],
            return_inverse=True,
        )
        parents, labels = np.divmod(edges, len(keys))
        fanouts = np.bincount(parents, minlength=len(node_counts))
        pointers = ragged.lengths_to_offsets(fanouts)
        label_offsets = ragged.lengths_to_offsets(
            np.append(0, labels + 1)[pointers[1:]] * (fanouts > 0)
        )
        arrays[f"pointers{depth}"] = elias_fano.encode(pointers)
        arrays[f"labels{depth}"] = elias_fano.encode(
            np.append(0, label_offsets[parents] + labels + 1)
        )
        arrays[f"backoffs{depth}"] = smoothing.encode_backoff_weight(
            np.maximum(node_counts, 1), fanouts
        )
        context_counts = node_counts[parents]
        context_ids = prefix_ids[parents]
        node_counts, prefix_ids = compute_node_counts(nodes, len(edges), depth)
        arrays[f"probabilities{depth}"] = smoothing.encode_discounted_probability(
            node_counts, context_counts
        )
        np.add.at(
            light_successor_counts,
            context_ids[(context_ids != LIGHT) & (prefix_ids == LIGHT)],
            1,
        )
    return arrays, light_successor_counts


class Shard:
    """Looks up token windows in the arrays from `build_shard`. Pass None for an empty shard."""

    def __init__(self, arrays: Arrays | None, directory: ShardDirectory):
        if arrays is None:
            empty_windows = np.zeros((0, directory.order), np.int64)
            arrays, _ = build_shard(empty_windows, empty_windows[:, 0], directory)
        self._arrays, self._directory = arrays, directory
        self._keys = pd.Index(np.cumsum(decode_varints(arrays["keys"])))
        self._counts = np.append(decode_varints(arrays["counts"]), 0)
        self._sequences = {
            name: elias_fano.EliasFano(array)
            for name, array in arrays.items()
            if name.startswith(("pointers", "labels"))
        }

    def look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of each window's first word and two quantised codes per later word.

        The codes are the backoff weight of the preceding context and the word's discounted
        probability given that context.
        """
        nodes = self._keys.get_indexer(windows[:, 0])
        counts = self._counts[nodes]
        codes = np.empty((len(windows), windows.shape[1] - 1, 2), np.uint8)
        codes[..., 0], codes[..., 1] = smoothing.CERTAIN, smoothing.IMPOSSIBLE
        active_rows = np.flatnonzero(nodes >= 0)
        nodes = nodes[active_rows]
        for depth in range(1, windows.shape[1]):
            codes[active_rows, depth - 1, 0] = self._arrays[f"backoffs{depth}"][nodes]
            word_ids = self._keys.get_indexer(windows[active_rows, depth])
            match_indices, nodes = self._children(depth, nodes, word_ids)
            active_rows = active_rows[match_indices]
            codes[active_rows, depth - 1, 1] = self._arrays[f"probabilities{depth}"][
                nodes
            ]
        self._fill_in_heavy(windows, counts, codes)
        return counts, codes

    def _children(
        self, depth: int, context_nodes: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (context, word) pairs in the trie, and their child nodes."""
        pointers, labels = (
            self._sequences[f"{name}{depth}"] for name in ("pointers", "labels")
        )
        # `labels` has a leading zero, so index n holds the label preceding node n.
        starts = pointers[context_nodes]
        ends = pointers[context_nodes + 1]
        targets = labels[starts] + word_ids + 1
        positions = labels.successors(targets, starts + 1, ends + 1)
        match_indices = np.flatnonzero(
            (positions <= ends) & (labels[np.minimum(positions, ends)] == targets)
        )
        return match_indices, positions[match_indices] - 1

    def _fill_in_heavy(
        self, windows: np.ndarray, counts: np.ndarray, codes: np.ndarray
    ) -> None:
        directory = self._directory
        for depth, prefix_ids in enumerate(directory.heavy_prefixes(windows)[:-1]):
            heavy_rows = np.flatnonzero(prefix_ids != LIGHT)
            inverse, heavy_ids = pd.factorize(prefix_ids[heavy_rows])
            prefix_counts = directory.heavy_counts[heavy_ids]
            successor_counts = directory.heavy_successors[heavy_ids]
            codes[heavy_rows, depth, 0] = smoothing.encode_backoff_weight(
                prefix_counts, successor_counts
            )[inverse]
            if depth:
                context_counts = directory.heavy_counts[
                    decode_edge_parents(directory.heavy_links[heavy_ids])
                ]
                codes[heavy_rows, depth - 1, 1] = (
                    smoothing.encode_discounted_probability(
                        prefix_counts, context_counts
                    )[inverse]
                )
            else:
                counts[heavy_rows] = prefix_counts[inverse]

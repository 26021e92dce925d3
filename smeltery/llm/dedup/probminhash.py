"""Weighted word shingles, ProbMinHash signatures and probability Jaccard similarity.

Probability Jaccard (Moulton and Jiang, 2018) equals the Jaccard index when no shingle repeats.
ProbMinHash (Ertl, 2020) produces signatures whose registers match with exactly that probability.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.common import ragged
from smeltery.llm.common.hashing import (
    GOLDEN_RATIO_64,
    hash_windows,
    mix64,
    remaining_lengths,
)
from smeltery.llm.common.scanning import split_on_whitespace

ShingleBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for near-duplicate detection.

    Near-duplicates have a probability Jaccard similarity of at least `threshold` over their word
    shingles. With the default bands, the LSH false-negative rate is 1 in 20,000 for a pair at the
    threshold and 1 in two million for a pair at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_registers


class ShingleBags(NamedTuple):
    """Each text's distinct shingles, as sorted hashes, weighted by occurrence count."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> ShingleBag:
        """Return the shingles and weights of one text."""
        segment = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.shingles[segment], self.weights[segment]

    def shares(self) -> np.ndarray:
        """Return the weights normalized to sum to 1 within each text."""
        totals = ragged.segment_sums(self.weights, self.offsets)
        return self.weights / np.repeat(totals, np.diff(self.offsets))


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build shingles of `width` lowercase words. A shorter or empty text yields one shingle."""
    words = split_on_whitespace(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    is_full_window = remaining_lengths(words.offsets) >= np.repeat(
        np.minimum(lengths, width), lengths
    )
    offsets = ragged.lengths_to_offsets(np.maximum(lengths - width + 1, 1))
    shingles = np.zeros(offsets[-1], np.uint64)
    has_words = np.repeat(lengths > 0, np.diff(offsets))
    shingles[has_words] = hash_windows(words.hashes(), words.offsets, width)[
        is_full_window
    ]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    run_offsets = ragged.find_run_offsets(ragged.segment_ids(offsets), shingles)
    return ShingleBags(
        shingles[run_offsets[:-1]],
        np.diff(run_offsets),
        run_offsets.searchsorted(offsets),
    )


def compute_fingerprints(bags: ShingleBags) -> np.ndarray:
    """Return two 64-bit hashes per text, equal for texts with the same shingles and weights."""
    hashes = mix64(bags.shingles + mix64(bags.weights))
    return np.column_stack(
        [ragged.segment_sums(half, bags.offsets) for half in (hashes, mix64(hashes))]
    )


def compute_signatures(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of `n_registers` 16-bit registers for each text.

    Each shingle generates Poisson arrivals at a rate equal to its weight, each assigned to a
    random register. A register stores a 16-bit hash from the shingle that arrives first. A shingle
    stops once its arrival time reaches the largest register minimum of its text, since no later
    arrival can update a register. In long texts, almost all shingles stop after one arrival.
    """
    min_times = np.full((len(bags.offsets) - 1, n_registers), np.inf)
    signatures = np.zeros(min_times.shape, "<u2")
    text_idx = ragged.segment_ids(bags.offsets)
    rng_state = bags.shingles
    rates = bags.weights
    arrival_times = np.zeros(len(text_idx))
    while len(text_idx):
        rng_state = rng_state + GOLDEN_RATIO_64
        random_bits = mix64(rng_state)
        arrival_times -= np.log(((random_bits >> 11) + 0.5) / 2**53) / rates
        random_bits = mix64(random_bits)
        register_idx = text_idx * n_registers + (
            (random_bits >> 32) * n_registers >> 32
        ).astype(np.int64)
        np.minimum.at(min_times.ravel(), register_idx, arrival_times)
        is_min = min_times.ravel()[register_idx] == arrival_times
        signatures.ravel()[register_idx[is_min]] = random_bits[is_min]
        run_offsets = ragged.find_run_offsets(text_idx)
        active = arrival_times < np.repeat(
            min_times[text_idx[run_offsets[:-1]]].max(axis=1), np.diff(run_offsets)
        )
        text_idx = text_idx[active]
        rng_state = rng_state[active]
        rates = rates[active]
        arrival_times = arrival_times[active]
    return signatures


def probability_jaccard(bag_a: ShingleBag, bag_b: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity of two shingle bags.

    This is the sum over shared shingles i of 1 / sum_j max(a[j]/a[i], b[j]/b[i]). With shingles
    sorted by weight ratio, the maximum is the second term for j < i and the first for j >= i, so
    cumulative sums give all denominators.
    """
    _, idx_a, idx_b = np.intersect1d(bag_a[0], bag_b[0], True, True)
    a, b = bag_a[1][idx_a], bag_b[1][idx_b]
    order = np.argsort(a / b)
    a, b = a[order], b[order]
    partial_sums_a = bag_a[1].sum() - (np.cumsum(a) - a)
    partial_sums_b = bag_b[1].sum() - b.sum() + (np.cumsum(b) - b)
    return float(np.sum(1 / (partial_sums_a / a + partial_sums_b / b)))


class SimilarityBounds:
    """Vectorized upper bounds on the similarity between one text and every text in a batch.

    If shared shingles make up fractions p and q of two texts' weights, the similarity is at
    most pq / (p + q - pq). The bound is exact when no shingle repeats.
    """

    def __init__(self, bags: ShingleBags):
        self._offsets = bags.offsets
        self._numbers = np.unique(bags.shingles, return_inverse=True)[1]
        self._shares = bags.shares()

    def to(self, text_idx: int) -> np.ndarray:
        """Return an upper bound on each text's similarity to the text at `text_idx`."""
        segment = slice(self._offsets[text_idx], self._offsets[text_idx + 1])
        query_weights = np.zeros(len(self._numbers))
        query_weights[self._numbers[segment]] = self._shares[segment]
        shared_weights = query_weights[self._numbers]
        p = ragged.segment_sums(shared_weights, self._offsets)
        q = ragged.segment_sums(self._shares * (shared_weights > 0), self._offsets)
        return np.divide(p * q, p + q - p * q, out=np.zeros_like(p), where=p > 0)

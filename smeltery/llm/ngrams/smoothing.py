"""Interpolated absolute discounting (Ney et al., 1994), with probabilities quantised to one byte.

    P(word | context) = discounted(context, word) + backoff(context) * P(word | shorter context)

The base case is the word's add-one smoothed unigram probability.
"""

import numpy as np

DISCOUNT = 0.75

# A probability p is encoded as 36 * sqrt(-log2(p)), so high probabilities get the most precision.
_QUANTISATION_SCALE = 36
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    2.0 ** -((np.arange(IMPOSSIBLE) / _QUANTISATION_SCALE) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of the nearest `PROBABILITIES`, accurate to within 10% down to 1e-7."""
    codes = np.rint(_QUANTISATION_SCALE * np.sqrt(-np.log2(probabilities)))
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


def encode_discounted_probability(
    counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Return the quantised discounted probability of each n-gram given its context."""
    return quantise((counts - DISCOUNT) / context_counts)


def encode_backoff_weight(
    context_counts: np.ndarray, successor_counts: np.ndarray
) -> np.ndarray:
    """Return each context's quantised backoff weight, given its number of distinct successors."""
    return quantise(
        np.where(
            successor_counts > 0, DISCOUNT * successor_counts / context_counts, 1.0
        )
    )

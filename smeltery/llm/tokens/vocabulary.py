"""Byte-level BPE vocabulary loading, validation and precomputed lookup tables."""

import json
import math
import os
from functools import lru_cache
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer files map these bytes to their Latin-1 characters, and all others to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)


class Vocabulary:
    """The tokens and merges of a `tokenizer.json` with byte-level BPE and no normalizer.

    `token_bytes` holds the bytes of each token id, and `special_ids` holds the special tokens,
    which are matched before pre-tokenization. `whole_tokens` maps each string that encodes on its
    own as a single token to its id. Not every vocabulary entry qualifies: an earlier merge may
    cross the boundary between a token's two parts.
    """

    def __init__(self, config: dict):
        _require_byte_level(config)
        self.spelled_ids: dict[str, int] = config["model"]["vocab"]
        self.spelled_merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in config["model"]["merges"]
        ]
        self.special_ids = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(map(ALPHABET.index, text)) for text, i in self.spelled_ids.items()
        }
        id_to_bytes |= {i: text for text, i in self.special_ids.items()}
        self.token_bytes = [
            id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)
        ]

        # Maps each token to the (rank, left token, right token) of the merge that produces it.
        self._origins = {self.spelled_ids[char]: (-1, None, None) for char in ALPHABET}
        self._ranks: dict[tuple[int, int], int] = {}
        whole_ids = set(self._origins)
        for rank, (first, second) in enumerate(self.spelled_merges):
            left, right, merged = (
                self.spelled_ids[t] for t in (first, second, first + second)
            )
            if (
                merged in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    "each token must be made by one merge, after those of its parts"
                )
            if (
                left in whole_ids
                and right in whole_ids
                and self.stay_apart(left, right)
            ):
                whole_ids.add(merged)
            self._origins[merged], self._ranks[left, right] = (rank, left, right), rank
        self.whole_tokens = {self.token_bytes[token]: token for token in whole_ids}

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenation of two whole tokens encodes as those same two tokens.

        Undoes their merges in reverse order to visit every pair that was adjacent across the
        boundary, checking whether its merge rank is low enough for it to have merged first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the pair at the boundary wins a tie.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local tokenizer file, defaulting to the 50k tokenizer in `$TOKENIZER_DIR`."""
    return _parse_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_bytes()
    )


@lru_cache(maxsize=2)
def _parse_vocabulary(contents: bytes) -> Vocabulary:
    return Vocabulary(json.loads(contents))


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or any(map(model.get, unsupported_options))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(key)
            for token in config["added_tokens"]
            for key in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

"""Trie-based BPE encoding of text to token ids, and decoding of ids back to text.

Removing the last token of a BPE encoding gives the encoding of the remaining prefix, so only the
last token needs to be stored for each prefix. It is the unique whole token that ends there and
does not merge across its boundary with the last token of the preceding prefix. A depth-first trie
traversal computes this state once per node, regardless of how many words share the prefix.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.llm.common import ragged
from smeltery.llm.common.documents import select_texts
from smeltery.llm.common.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    pieces,
    iter_text_chunks,
)
from smeltery.llm.tokens.pretokens import pretokenize
from smeltery.llm.tokens.vocabulary import Vocabulary, load_vocabulary

# Each text chunk of this size is encoded with a single trie.
_TRIE_CHUNK_BYTES = 2**23
# Comparing adjacent words uses roughly 40x their size in memory.
_COMPARE_CHUNK_BYTES = 2**16
_BOUNDARY_CACHE_SIZE = 2**17


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the `doc_id` and token `ids` of each row, matching the `tokenizers` library.

    No special tokens are added, but a special token's string in the text encodes as that token.
    Empty or null text yields no ids. Rows are processed independently, so duplicate rows and null
    document ids pass through, and there is no shuffle.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def encode(texts: pa.Array) -> Columns:
        return [encode_texts(texts, vocabulary_bc.value)]

    return map_texts(select_texts(docs), encode, "ids array<int>", _TRIE_CHUNK_BYTES)


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the `doc_id`, `ids` and decoded `text` of each row.

    Special tokens decode to their strings. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. The output of `encode_documents` is decoded in the same Python workers
    that encode it.
    """
    token_bytes = pa.array([*load_vocabulary(tokenizer_path).token_bytes, b""])
    token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(token_bytes)

    def decode(batches: Batches) -> Iterator[Columns]:
        for chunk in pieces(batches, column="ids"):
            yield [*chunk.columns, _decode(chunk["ids"], token_bytes_bc.value)]

    if encoded.dtypes != [("doc_id", "bigint"), ("ids", "array<int>")]:
        encoded = encoded.select(
            col("doc_id").cast("long"), col("ids").cast("array<int>")
        )
    return map_batches(encoded, decode, "doc_id long, ids array<int>, text string")


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text to token ids, using one trie of the batch's distinct pre-tokens."""
    pretokens = pretokenize(texts, vocabulary.special_ids)
    order = pc.sort_indices(pretokens.distinct).to_numpy()
    encodings = _walk_trie(pretokens.distinct.take(order), vocabulary)
    return pretokens.expand(encodings.take(np.argsort(order)))


def _walk_trie(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode sorted distinct words, which are the paths of their trie in depth-first order.

    `last_tokens[d]` is the last token of the prefix at depth d on the current path. For each word,
    backtrack to the prefix it shares with the previous word, then descend through the new nodes.
    """
    get_token_id = vocabulary.whole_tokens.get
    special_ids = vocabulary.special_ids
    is_valid_pair = lru_cache(_BOUNDARY_CACHE_SIZE)(vocabulary.stay_apart)
    token_lengths = [len(token_bytes) for token_bytes in vocabulary.token_bytes]
    last_tokens: list[int | None] = [None]
    ids, offsets = array("i"), array("i", [0])
    for word, prefix_length in _iter_trie_paths(words):
        del last_tokens[prefix_length + 1 :]
        for depth in range(prefix_length + 1, len(word) + 1):
            for start in range(depth - 1, -1, -1):
                token = get_token_id(word[start:depth])
                if token is not None and (
                    start == 0 or is_valid_pair(last_tokens[start], token)
                ):
                    break
            last_tokens.append(token)
        if word in special_ids:
            ids.append(special_ids[word])
        else:
            reversed_ids, depth = [], len(word)
            while depth:
                reversed_ids.append(last_tokens[depth])
                depth -= token_lengths[last_tokens[depth]]
            ids.extend(reversed_ids[::-1])
        offsets.append(len(ids))
    return ragged.to_list_array(np.array(ids, np.int32), np.array(offsets))


def _iter_trie_paths(words: pa.BinaryArray) -> Iterator[tuple[bytes, int]]:
    """Yield each word and the depth to backtrack to. Each chunk restarts from the root."""
    for chunk in iter_text_chunks(words, _COMPARE_CHUNK_BYTES):
        yield from zip(chunk.to_pylist(), _common_prefix_lengths(chunk).tolist())


def _common_prefix_lengths(words: pa.BinaryArray) -> np.ndarray:
    """Return the length in bytes of each word's common prefix with the previous word."""
    data, offsets = ragged.from_binary_array(words)
    lengths = np.diff(offsets)
    prefix_lengths = np.minimum(lengths, np.append(0, lengths)[:-1])
    compare_offsets = ragged.lengths_to_offsets(prefix_lengths)
    word_idx = ragged.segment_ids(compare_offsets)
    byte_idx = np.arange(len(word_idx)) - compare_offsets[word_idx]
    mismatch = (
        data[offsets[word_idx] + byte_idx] != data[offsets[word_idx - 1] + byte_idx]
    )
    np.minimum.at(prefix_lengths, word_idx[mismatch], byte_idx[mismatch])
    return prefix_lengths


def _decode(id_lists: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.Array:
    """Decode ids to text. `token_bytes` is indexed by id; its empty last entry is the fallback."""
    offsets = ragged.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    token_lists = ragged.to_list_array(
        token_bytes.take(np.minimum(ids, len(token_bytes) - 1)), offsets
    )
    texts = pc.binary_join(token_lists, pa.scalar(b""))
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])

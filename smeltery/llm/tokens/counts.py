"""Token counting without materializing token ids.

Most pre-tokens in real text encode as a single token. Those strings are precomputed when the
vocabulary is loaded, so they cost only a set lookup, and BPE merges run only on the rest.
"""

import codecs
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Token
from tokenizers.models import BPE

from smeltery.llm.common import ragged
from smeltery.llm.common.documents import select_texts
from smeltery.llm.common.tasks import Columns, map_texts
from smeltery.llm.tokens.pretokens import PRETOKEN_CHUNK_BYTES, pretokenize
from smeltery.llm.tokens.vocabulary import ALPHABET, Vocabulary, load_vocabulary


def count_tokens(
    docs: DataFrame, limit: int = 512, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the `doc_id`, UTF-8 `n_bytes`, `n_tokens` and `over_limit` flag of each row.

    No special tokens are added, and a special token's string in the text counts as one token.
    Empty or null text has zero bytes and tokens. Duplicate rows and null document ids pass
    through, and there is no shuffle.
    """
    tokenizer = CachingTokenizer(load_vocabulary(tokenizer_path))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(texts: pa.Array) -> Columns:
        return [pc.binary_length(texts), tokenizer_bc.value.count(texts)]

    counts = map_texts(
        select_texts(docs), count, "n_bytes long, n_tokens long", PRETOKEN_CHUNK_BYTES
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


class CachingTokenizer:
    """Looks up whole tokens, and runs `tokenizers` BPE once per remaining distinct pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        token_to_id = vocabulary.whole_tokens | vocabulary.special_ids
        self._specials = list(vocabulary.special_ids)
        self._whole_tokens = pa.array(list(token_to_id), pa.binary())
        self._whole_ids = np.array(list(token_to_id.values()), np.int32)
        self._definition = vocabulary.spelled_ids, vocabulary.spelled_merges

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pretokens = pretokenize(texts, self._specials)
        misses = np.flatnonzero(self._find_whole(pretokens.distinct) < 0)
        token_counts = np.ones(len(pretokens.distinct), np.int64)
        token_counts[misses] = list(
            map(len, self._merge(pretokens.distinct.take(misses)))
        )
        return ragged.segment_sums(token_counts[pretokens.codes], pretokens.offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pretokens = pretokenize(texts, self._specials)
        indices = self._find_whole(pretokens.distinct)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._whole_ids) + np.arange(len(misses))
        ids = self._whole_ids.tolist()
        offsets = list(range(len(self._whole_ids) + 1))
        for tokens in self._merge(pretokens.distinct.take(misses)):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pretokens.expand(
            ragged.to_list_array(np.array(ids, np.int32), offsets).take(indices)
        )

    def _find_whole(self, pretokens: pa.BinaryArray) -> np.ndarray:
        """Return each pre-token's index in the whole-token lookup table, or -1 if absent."""
        return (
            pc.index_in(pretokens, self._whole_tokens).fill_null(-1).to_numpy().copy()
        )

    def _merge(self, pretokens: pa.BinaryArray) -> Iterator[list[Token]]:
        data, offsets = ragged.from_binary_array(pretokens)
        byte_level_text, _ = codecs.charmap_decode(data, "strict", ALPHABET)
        spans = map(slice, offsets.tolist(), offsets[1:].tolist())
        return map(self._model.tokenize, map(byte_level_text.__getitem__, spans))

    @cached_property
    def _model(self) -> BPE:
        return BPE(*self._definition, cache_capacity=0)

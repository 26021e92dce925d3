"""Small synthetic corpora for the tests."""

import random
from itertools import product

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ren tos ul va shen é ter".split()
_WORDS = "the of and to a in is it for was on as".split()
_WORDS += [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WEIGHTS = [1 / (rank + 2) for rank in range(len(_WORDS))]

ABUSIVE_WORDS = "zorp blurg snarf gribble wug".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\v\f\r",
    "x",
    "Ünï çödé ΣΑΣ 漢字 😀   \u0085 é \0 end",
    "it's they'll 'S ''d we've\n'm",
    "a<|endoftext|> b <|endoftext|><|endoftext|>'s <|endoftext",
    "a" * 30_000,
    "one two three four five " * 2_000,
]


def prose(seed, words=120):
    """Generate sentences with Zipf-like word frequencies, as in natural language."""
    rng, sentences = random.Random(seed), []
    remaining = rng.choices(_WORDS, _WEIGHTS, k=words)
    while remaining:
        sentence_length = rng.randrange(5, 15)
        sentences.append(" ".join(remaining[:sentence_length]).capitalize() + ".")
        remaining = remaining[sentence_length:]
    return " ".join(sentences)


def abuse(seed, words=120):
    """Generate prose with every thirtieth word replaced by an abusive word."""
    rng = random.Random(seed)
    clean_words = prose(seed, words).split()
    return " ".join(
        rng.choice(ABUSIVE_WORDS) if i % 30 == 7 else w
        for i, w in enumerate(clean_words)
    )


def make_documents(spark, texts, ids=None, partitions=3):
    """Build a DataFrame of documents, numbered from 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, "en", "web", None if text is None else len(text))
        for i, text in zip(ids, texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def make_edge_case_documents(spark, texts, ids=None):
    """Build documents with null metadata and extra columns that collide with operator column names."""
    extra_cols = "doc key keep text_hash class_id n_dropped kept toxic ids tokens _salt odd.name".split()
    docs = make_documents(spark, texts, ids).withColumns(
        {name: lit(name) for name in extra_cols}
    )
    return docs.withColumns(
        {name: lit(None).cast("string") for name in ("lang", "source")}
    )

"""Rule-based quality filtering of documents against per-language reference profiles.

Each document is profiled with two histograms: character classes, and its language's most common
words. Each is compared with the language's reference by Jensen-Shannon distance. Only built-in
DataFrame functions are used, and document text is never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from smeltery.llm.common.documents import select_texts
from smeltery.llm.common.tasks import store
from smeltery.operators.joins import join_dimension
from smeltery.operators.versions import get_top_n_per_key

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5
_NUM_COMMON_WORDS = 12
# Character classes: lowercase and caseless letters, whitespace, uppercase letters, digits, prose
# punctuation, and markup/spam symbols. All other characters fall into a final catch-all class.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    r"[\x20\x09-\x0D]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}]""",
    r"[#*$%&|<>]",
)
_SPACES, _SYMBOLS = 1, 5
_HISTOGRAM_BINS = {
    "chars": len(_CHAR_CLASS_PATTERNS) + 1,
    "words": _NUM_COMMON_WORDS + 1,
}

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` percent of its words are in repeated 5-grams.

    Histograms of short documents deviate from the reference through sampling noise alone. The
    distance checks therefore require at least `min_words_for_chars` or `min_words_for_words` words,
    and the squared distance may exceed the squared threshold by `chance` divided by the word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.12
    max_word_distance: float = 0.2
    min_words_for_chars: int = 10
    min_words_for_words: int = 50
    chance: float = 3.0


def evaluate_quality_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row of `doc_id`, `text` and `lang`.

    Returns `doc_id`, the counts in `BASE_COLUMNS`, `base_failed`, `kept`, `char_distance` and
    `word_distance`. Words are delimited by ASCII whitespace. Empty or null text has zero counts
    and null distances, and fails. Rows without a language share one reference and skip the word
    distance check. If a language has no reference, only the base rules apply. Duplicate rows are
    preserved.

    `references` is the output of `build_reference_profiles`. If omitted, it is computed from all
    of `docs`.
    """
    common_words = (
        _find_common_words(docs)
        if references is None
        else references.select("lang", "common")
    )
    profiles = store(_build_document_profiles(docs, common_words, thresholds))
    references = (
        _compute_reference_histograms(profiles, thresholds)
        if references is None
        else references
    )
    flagged = _with_quality_flags(profiles, references.drop("common"), thresholds)
    return flagged.select(
        "doc_id", *BASE_COLUMNS, "base_failed", "kept", "char_distance", "word_distance"
    )


def build_reference_profiles(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the `common` words and `usual_chars` and `usual_words` distributions per `lang`."""
    common_words = _find_common_words(docs)
    return _compute_reference_histograms(
        store(_build_document_profiles(docs, common_words, thresholds)), thresholds
    ).join(common_words, "lang")


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(prob: Column, other: Column) -> Column:
        return when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (prob + other)))

    terms = zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))
    return sqrt(F.abs(_array_sum(terms, 0.0)) / 2)


def _select_texts_with_language(docs: DataFrame) -> DataFrame:
    return select_texts(docs, coalesce("lang", lit("")).alias("lang"))


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(_WORD_PATTERN), 0)


def _find_common_words(docs: DataFrame) -> DataFrame:
    """Return each language's top words by document frequency, without normalizing them."""
    word = explode(array_distinct(_extract_words())).alias("word")
    doc_words = _select_texts_with_language(docs).select("lang", word)
    doc_freqs = doc_words.groupBy("lang", "word").count()
    top_words = get_top_n_per_key(
        doc_freqs, ["lang"], [desc("count"), col("word")], _NUM_COMMON_WORDS, "rank"
    )
    return store(
        top_words.groupBy("lang").agg(sort_array(collect_list("word")).alias("common"))
    )


def _build_document_profiles(
    docs: DataFrame, common_words: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute each document's base counts and normalized `chars` and `words` histograms."""
    hashes, n_words, char_counts = col("hashes"), size("hashes"), col("chars")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    common_counts = [
        n_words - size(array_remove(hashes, xxhash64(get("common", i))))
        for i in range(_NUM_COMMON_WORDS)
    ]
    base_counts = (
        n_words,
        length("text") - char_counts[_SPACES],
        char_counts[_SYMBOLS],
        _evaluate_once(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        _count_repeated_words(hashes),
    )
    n_words, scaled_repeats = col("n_words"), 100 * col("n_repeat_words")
    failed = (n_words < thresholds.min_words) | (
        scaled_repeats > thresholds.max_repeat_percent * n_words
    )
    n_other_words = (n_words - _array_sum(col("uses"))).cast("int")
    return (
        join_dimension(_select_texts_with_language(docs), common_words, "lang")
        .withColumn("hashes", transform(_extract_words(), lambda word: xxhash64(word)))
        .withColumns(
            {"chars": _count_char_classes(col("text")), "uses": array(*common_counts)}
        )
        .withColumns(
            {name: count.cast("long") for name, count in zip(BASE_COLUMNS, base_counts)}
        )
        .select(
            "doc_id",
            "lang",
            *BASE_COLUMNS,
            failed.alias("base_failed"),
            _shares(char_counts).alias("chars"),
            _shares(array_append("uses", n_other_words)).alias("words"),
        )
    )


def _count_char_classes(
    text: Column, patterns: tuple[str, ...] = _CHAR_CLASS_PATTERNS
) -> Column:
    """Count characters per class by removing each class in turn and comparing text lengths."""
    if not patterns:
        return array(length(text))

    def build_counts(remaining: Column) -> Column:
        return array_prepend(
            _count_char_classes(remaining, patterns[1:]),
            length(text) - length(remaining),
        )

    return _evaluate_once(regexp_replace(text, patterns[0] + "+", ""), build_counts)


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    n_ngrams = size(hashes) - _REPEAT_WINDOW + 1
    ngrams = transform(
        sequence(lit(1), n_ngrams),
        lambda pos: xxhash64(F.slice(hashes, pos, _REPEAT_WINDOW)),
    )

    def count_covered_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda h, pos: struct(h.alias("hash"), pos.alias("at"))
        )
        starts = _evaluate_once(
            sort_array(indexed),
            lambda by_hash: sort_array(find_duplicates(by_hash)["at"]),
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            _evaluate_once(starts, span_union_length)
        )

    def find_duplicates(by_hash: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(by_hash, i - 1)["hash"], get(by_hash, i + 1)["hash"]
            )

        return F.filter(by_hash, is_duplicate)

    def span_union_length(starts: Column) -> Column:
        width = lit(_REPEAT_WINDOW)
        return _array_sum(
            transform(starts, lambda pos, i: least(pos - get(starts, i - 1), width))
        )

    return when(n_ngrams < 2, 0).otherwise(_evaluate_once(ngrams, count_covered_words))


def _compute_reference_histograms(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Average the histograms of documents passing the base rules, then repeat without outliers."""
    passing = profiles.filter(~col("base_failed"))
    initial_means = store(_compute_mean_histograms(passing))
    return store(
        _compute_mean_histograms(
            _with_quality_flags(passing, initial_means, thresholds).filter("kept")
        )
    )


def _compute_mean_histograms(profiles: DataFrame) -> DataFrame:
    def mean(proportion: Column) -> Column:
        # Aggregate as decimals so the result does not depend on summation order.
        return avg(proportion.cast("decimal(10, 9)")).cast("double")

    return profiles.groupBy("lang").agg(
        *(
            array(*(mean(col(name)[i]) for i in range(n_bins))).alias(f"usual_{name}")
            for name, n_bins in _HISTOGRAM_BINS.items()
        )
    )


def _with_quality_flags(
    profiles: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    def is_outlier(distance_col: str, threshold: float, min_words: int) -> Column:
        max_distance = sqrt(
            threshold**2 + try_divide(lit(thresholds.chance), "n_words")
        )
        return (col("n_words") >= min_words) & (col(distance_col) > max_distance)

    char_outlier = is_outlier(
        "char_distance", thresholds.max_char_distance, thresholds.min_words_for_chars
    )
    word_outlier = is_outlier(
        "word_distance", thresholds.max_word_distance, thresholds.min_words_for_words
    )
    failed = col("base_failed") | char_outlier | (word_outlier & (col("lang") != ""))
    return (
        join_dimension(profiles, references, "lang")
        .withColumn(
            "char_distance", jensen_shannon_distance(col("chars"), col("usual_chars"))
        )
        .withColumn(
            "word_distance", jensen_shannon_distance(col("words"), col("usual_words"))
        )
        .withColumn("kept", ~coalesce(failed, lit(False)))
    )


def _shares(counts: Column) -> Column:
    """Normalize counts to proportions, or return null if they sum to 0."""

    def normalize(counts: Column) -> Column:
        return _evaluate_once(
            _array_sum(counts),
            lambda n: when(n > 0, transform(counts, lambda c: c / n)),
        )

    return _evaluate_once(counts, normalize)


def _array_sum(values: Column, zero: float = 0) -> Column:
    return aggregate(values, lit(zero), lambda acc, x: acc + x)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    An expression inlined in a lambda would be re-evaluated for every array element.
    """
    return transform(array(value), func)[0]

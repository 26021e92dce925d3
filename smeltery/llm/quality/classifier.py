"""A linear quality classifier over hashed features, trained with weak supervision."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, pmod, struct, xxhash64

from smeltery.llm.common import ragged
from smeltery.llm.common.documents import select_texts, sanitize_text
from smeltery.llm.common.tasks import (
    Batches,
    Columns,
    map_groups,
    map_texts,
    ship_library,
    iter_text_chunks,
)
from smeltery.llm.quality.abuse import AbuseLexicon, train_abuse_lexicon
from smeltery.llm.quality.features import METRIC_NAMES, WordFeatures
from smeltery.llm.quality.weak_labels import (
    LabelModel,
    fit_label_model,
    heuristic_labellers,
)

_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRIC_NAMES)
_DOCS_PER_FIT = 2500
_PENALTY, _ITERATIONS = 3e-5, 150
# 1 / L, where L is the maximum curvature of the loss for features of this magnitude.
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket feature weights, the label model used to train them, and an abuse lexicon."""

    weights: np.ndarray
    intercept: float
    labels: LabelModel
    abuse: AbuseLexicon

    def assess(self, spark: SparkSession) -> Column:
        """Return a struct column with the `quality_score` and `toxic` flag for the `text` column.

        The score is the probability of high-quality prose, or 0 if the text is null or has no words.
        """
        ship_library(spark)
        model_bc = spark.sparkContext.broadcast(self)

        @arrow_udf("quality_score double, toxic boolean")
        def assessment(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [model_bc.value._assess(chunk) for chunk in iter_text_chunks(texts)]
            )

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it per field access.
        return assessment.asNondeterministic()(sanitize_text())

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        bucket_indices, values, offsets = WordFeatures(texts).features(
            len(self.weights)
        )
        logits = self.intercept + ragged.segment_sums(
            self.weights[bucket_indices] * values, offsets
        )
        scores = (np.diff(offsets) > 0) / (1 + np.exp(-logits))
        fields = {"quality_score": scores, "toxic": self.abuse.condemn(texts)}
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    training_docs: int = 20_000,
    n_buckets: int = 2**16,
    toxicity_marks: DataFrame | None = None,
) -> QualityModel:
    """Train a quality model on documents without human quality labels.

    The accuracies of the `labellers` (default: `heuristic_labellers`) are estimated from all rows.
    The linear model is then fitted to the posterior labels of about `training_docs` rows, sampled
    by a hash of ID and text and then deduplicated. Each task fits a few thousand rows, and the
    resulting weights are averaged. Empty input produces a model that scores 0.5 for every text
    containing words.

    If `toxicity_marks` (`doc_id`, `toxic`) is provided, the model also learns up to `n_buckets`
    abusive words and as many stems, from up to about `training_docs` documents per language and
    toxicity label. Otherwise, no text is flagged as toxic.
    """
    labellers = labellers or heuristic_labellers()
    texts = select_texts(docs)
    metrics = map_texts(texts.select("text"), _compute_metrics, _METRICS_SCHEMA)
    label_model = fit_label_model(metrics, labellers)

    def extract_features(texts: pa.Array) -> Columns:
        word_features = WordFeatures(texts)
        *sparse_arrays, offsets = word_features.features(n_buckets)
        return [
            *word_features.measures(),
            *(ragged.to_list_array(array, offsets) for array in sparse_arrays),
        ]

    def fit_group(batches: Batches) -> Iterator[Columns]:
        yield np.arange(n_buckets + 1), _fit_logistic_regression(
            pa.concat_batches(list(batches)), n_buckets
        )

    n_docs = max(texts.count(), 1)
    sample = texts.filter(pmod(xxhash64("doc_id", "text"), n_docs) < training_docs)
    group_id = pmod(xxhash64("text"), -(-min(n_docs, training_docs) // _DOCS_PER_FIT))
    examples = map_texts(
        sample.select(group_id.alias("share"), "text").distinct(),
        extract_features,
        f"{_METRICS_SCHEMA}, buckets array<int>, values array<double>",
    )
    labelled_examples = examples.filter(col("n_words") > 0).withColumn(
        "good", label_model.posterior(labellers)
    )
    group_weights = map_groups(
        labelled_examples, "share", fit_group, "bucket long, weight double"
    )
    bucket_indices, mean_weights = (
        group_weights.groupBy("bucket").avg("weight").toArrow().columns
    )
    weights = np.zeros(n_buckets + 1)
    weights[bucket_indices.to_numpy()] = mean_weights.to_numpy()
    abuse_lexicon = AbuseLexicon()
    if toxicity_marks is not None:
        abuse_lexicon = train_abuse_lexicon(
            docs, toxicity_marks, training_docs, n_buckets
        )
    return QualityModel(weights[:-1], float(weights[-1]), label_model, abuse_lexicon)


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `quality_score`, and the `kept` and `toxic` flags for every row.

    A row is kept if its score is at least `threshold` and it is not toxic. If `model` is omitted,
    one is trained on `docs`. Empty, blank and null texts score 0. Duplicate rows and null IDs are
    preserved.
    """
    return _predict_quality(docs, model, threshold).select(
        "doc.doc_id", "quality_score", "kept", "toxic"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `classify_quality` marks as `kept`. Filtering requires no shuffle."""
    return _predict_quality(docs, model, threshold).filter("kept").select("doc.*")


def _predict_quality(
    docs: DataFrame, model: QualityModel | None, threshold: float
) -> DataFrame:
    """Return predictions, nesting each input row in a `doc` struct to avoid name collisions."""
    prediction_col = (model or train_quality_model(docs)).assess(docs.sparkSession)
    predictions = docs.select(
        struct("*").alias("doc"), prediction_col.alias("assessment")
    )
    should_keep = (col("quality_score") >= threshold) & ~col("toxic")
    return predictions.select("doc", "assessment.*").withColumn("kept", should_keep)


def _compute_metrics(texts: pa.Array) -> Columns:
    return WordFeatures(texts).measures()


def _fit_logistic_regression(examples: pa.RecordBatch, n_buckets: int) -> np.ndarray:
    """Fit logistic regression to soft labels using Nesterov accelerated gradient descent.

    Returns the weights, with the intercept as the last element.
    """
    bucket_indices, offsets = ragged.from_list_array(examples["buckets"])
    bucket_indices = bucket_indices.astype(np.intp)
    values = examples["values"].flatten().to_numpy()
    soft_labels = examples["good"].to_numpy()
    row_lengths = np.diff(offsets)
    weights = lookahead = np.zeros(n_buckets + 1)
    for step in range(_ITERATIONS):
        logits = lookahead[-1] + ragged.segment_sums(
            lookahead[bucket_indices] * values, offsets
        )
        errors = (1 / (1 + np.exp(-logits)) - soft_labels) / len(soft_labels)
        loss_gradient = np.bincount(
            bucket_indices, np.repeat(errors, row_lengths) * values, n_buckets
        )
        gradient = np.append(loss_gradient + _PENALTY * lookahead[:-1], errors.sum())
        prev_weights = weights
        weights = lookahead - _LEARNING_RATE * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights

"""Predict a product's line from its name, category and cost using leave-one-out naive Bayes.

The model is a table of feature counts. Subtracting a product's own contribution gives exactly the
model trained on all other products, so each prediction is independent of the product's own label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
)

from smeltery.functions.numbers import total
from smeltery.models.probabilities import argmax, softmax
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize
from smeltery.warehouse.gold import get_current_products
from smeltery.warehouse.silver import PRODUCT_LINE_BY_CODE

_PRODUCT_LINES = list(PRODUCT_LINE_BY_CODE.values())
# Pseudocount added to each feature, split by the class priors, so that no line has zero probability.
_SMOOTHING = 2
# Prior log odds against a feature being informative.
_SHRINKAGE_STRENGTH = 2.0


def predict_product_lines(product_versions: DataFrame) -> DataFrame:
    """Predict the line, with its probability, for each current product in silver `product_versions`."""
    products = materialize(
        get_current_products(product_versions).select(
            "prd_key", "prd_line", _extract_features()
        )
    )
    one_hot = {line: (col("prd_line") == line).cast("int") for line in _PRODUCT_LINES}
    count_exprs = [total(one_hot[line]).alias(line) for line in _PRODUCT_LINES]
    class_counts = products.agg(*count_exprs).first()
    train_size = sum(class_counts) - col("prd_line").isin(_PRODUCT_LINES).cast("int")
    priors = {
        line: (class_counts[line] - one_hot[line] + 1) / (train_size + len(one_hot))
        for line in _PRODUCT_LINES
    }

    features = products.select("prd_key", "prd_line", explode("clues").alias("clue"))
    feature_counts = join_dimension(
        features, features.groupBy("clue").agg(*count_exprs), "clue"
    )
    leave_one_out_counts = feature_counts.withColumns(
        {line: col(line) - one_hot[line] for line in _PRODUCT_LINES}
    )
    log_odds = (
        _compute_feature_log_odds(leave_one_out_counts, priors)
        .groupBy("prd_key", "prd_line")
        .agg(
            *((log(priors[line]) + F.sum(line)).alias(line) for line in _PRODUCT_LINES)
        )
    )
    return softmax(log_odds, _PRODUCT_LINES).select(
        col("prd_key").alias("product_key"),
        col("prd_line").alias("product_line"),
        lit(_PRODUCT_LINES)[argmax(_PRODUCT_LINES)].alias("predicted_line"),
        greatest(*_PRODUCT_LINES).alias("confidence"),
    )


def _compute_feature_log_odds(
    feature_counts: DataFrame, priors: dict[str, Column]
) -> DataFrame:
    """Replace a feature's count for each product line with its log-odds contribution to that line.

    Most words are uninformative, and their noise would accumulate. Each feature is therefore
    weighted by the probability, under the Bayesian information criterion (BIC), that its class
    distribution differs from the priors.
    """
    total_count = col("seen")
    log_ratios = {
        line: log((col(line) / prior + _SMOOTHING) / (total_count + _SMOOTHING))
        for line, prior in priors.items()
    }
    log_likelihood_gain = sum(col(line) * ratio for line, ratio in log_ratios.items())
    penalty = (len(priors) - 1) / 2 * log1p(total_count) + _SHRINKAGE_STRENGTH
    return (
        feature_counts.withColumn("seen", sum(map(col, priors)))
        .withColumns(
            log_ratios | {"weight": 1 / (1 + exp(penalty - log_likelihood_gain))}
        )
        .withColumns({line: col(line) * col("weight") for line in priors})
    )


def _extract_features() -> Column:
    """Build the feature array from the name tokens, the category and the log2 cost bucket.

    Tokens never contain a colon, so they cannot collide with the category or cost features.
    """
    name = lower(coalesce("prd_nm", lit("")))
    tokens = array_distinct(regexp_extract_all(name, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    category = concat_ws(":", lit("category"), "cat_id")
    cost_bucket = concat_ws(":", lit("cost"), floor(log2(greatest("prd_cost", lit(1)))))
    return concat(tokens, array(category, cost_bucket)).alias("clues")

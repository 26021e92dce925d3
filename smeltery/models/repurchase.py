"""Repurchase probability, estimated by logistic regression on each customer's order history."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    median,
    posexplode,
    when,
    zeroifnull,
)

from smeltery.functions.numbers import total
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize, short_lived_steps

_LOOKBACK_DAYS = (90, 182, 365)
_TRAINING_PERIODS = 2
# Orders get a weight of 0.5 on days with this multiple of the median daily customer count.
_HALF_WEIGHT_CUSTOMER_COUNT = 30


def score_repurchase(lines: DataFrame, cutoff: dt.date, months: int = 6) -> DataFrame:
    """Score the probability that each existing customer orders within `months` of `cutoff`.

    Only customers who ordered before `cutoff` are scored. The model is trained on snapshots from
    one and two periods earlier, whose label windows all end before the cutoff. `repurchased` is
    the observed outcome and does not affect `score`.
    """
    with short_lived_steps() as step:
        order_days = step(lines.select("customer_id", "order_date").dropna().distinct())
        weighted = join_dimension(
            order_days, step(_compute_day_weights(order_days, cutoff)), "order_date"
        )
        examples = materialize(_build_examples(weighted, cutoff, months))
    score = _fit_model(examples.filter(col("periods_back") > 0))
    scoring_examples = examples.filter(col("periods_back") == 0)
    return scoring_examples.select("customer_id", score.alias("score"), "repurchased")


def _compute_day_weights(order_days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Compute a weight for each order date before the cutoff, down-weighting volume spikes.

    Unusually many customers on one day suggest a promotion or a placeholder date. The weight
    decays smoothly with the customer count, is about 1 on ordinary days, and never reaches 0.
    """
    daily_counts = (
        order_days.filter(col("order_date") < cutoff).groupBy("order_date").count()
    )
    # One row per calendar day is left, so a single partition is safe at any scale.
    ratio = (
        col("count")
        / median("count").over(Window.partitionBy())
        / _HALF_WEIGHT_CUSTOMER_COUNT
    )
    return daily_counts.select("order_date", (1 / (1 + ratio**2)).alias("weight"))


def _build_examples(order_days: DataFrame, cutoff: dt.date, months: int) -> DataFrame:
    """Build each customer's features and outcome as of the cutoff and each training snapshot."""
    snapshots = order_days.withColumn(
        "periods_back", explode(lit(list(range(_TRAINING_PERIODS + 1))))
    )
    start = add_months(lit(cutoff), -months * col("periods_back"))
    end = add_months(lit(cutoff), months * (1 - col("periods_back")))
    age, weight = col("age"), col("weight")

    def sum_order_weights(condition: Column) -> Column:
        return total(when((age > 0) & condition, weight))

    # Recency and tenure favour each customer's highest-weighted orders.
    max_weight = F.max(when(age > 0, weight))
    features = [
        F.min(when(age > 0, age / weight)) * max_weight,
        F.max(when(age > 0, age * weight)) / max_weight,
        sum_order_weights(lit(True)),
        *(sum_order_weights(age <= lookback) for lookback in _LOOKBACK_DAYS),
    ]
    return (
        snapshots.filter(col("order_date") < end)
        .withColumn("age", datediff(start, "order_date"))
        .groupBy("customer_id", "periods_back")
        .agg(
            array(*map(log1p, features)).alias("features"),
            bool_or(age <= 0).alias("repurchased"),
            zeroifnull(F.max(when(age <= 0, weight))).alias("outcome"),
            (F.max(age) > 0).alias("has_history"),
        )
        .filter("has_history")
    )


def _fit_model(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression on `features`.

    `outcome` is the weight of the repurchase and acts as a soft label: each example is positive
    with weight `outcome` and negative with weight 1 - `outcome`.
    """
    num_examples, num_repurchases = training.agg(
        count("*"), count_if("repurchased")
    ).first()
    if num_repurchases in (0, num_examples):
        # Only one class is present, so fall back to the Laplace-smoothed base rate.
        return lit((num_repurchases + 1) / (num_examples + 2))
    labelled = training.select(
        array_to_vector("features").alias("features"),
        posexplode(array(1 - col("outcome"), "outcome")).alias("label", "weight"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="weight").fit(
        labelled
    )
    terms = (
        col("features")[i] * float(coef) for i, coef in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

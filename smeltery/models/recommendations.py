"""Product recommendations from a mixture model of customer preferences.

Customers are modelled as a mixture of groups, each with its own probability distribution over
products, fitted by expectation-maximisation (EM). Every product is ranked for every group, and a
customer is recommended their group's top products that they have not bought. All steps are linear
in the number of purchases: there are no pairwise comparisons of products or customers.
"""

import datetime as dt
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
)

from smeltery.functions.numbers import total
from smeltery.models.probabilities import argmax, softmax
from smeltery.operators.joins import join_dimension, repeated_lookup
from smeltery.operators.ranking import add_running_totals
from smeltery.operators.skew import HotKeys
from smeltery.operators.versions import get_top_n_per_key
from smeltery.sources.scratch import materialize, release_materialized

# Weight of overall popularity when smoothing each group's product probabilities.
_POPULARITY_WEIGHT = 0.1
# EM stops once an iteration's relative gain in mutual information is at most this value.
_TOLERANCE = 0.1
_RANKS_PER_ROW = 10_000


def recommend_products(
    lines: DataFrame,
    cutoff: dt.date,
    count: int = 10,
    num_groups: int = 20,
    max_iterations: int = 10,
) -> DataFrame:
    """Recommend `count` unpurchased products per customer, using only orders before `cutoff`.

    `score` is the product's expected share of the customer's purchases.
    """
    history = lines.filter(col("order_date") < cutoff)
    purchases = materialize(
        history.select("customer_id", "product_key").dropna().distinct()
    )
    columns = [f"group_{i}" for i in range(num_groups)]
    hot_keys = HotKeys(purchases, "customer_id", "product_key")
    with (
        repeated_lookup(purchases, "customer_id", hot_keys) as join_on_customer,
        repeated_lookup(purchases, "product_key", hot_keys) as join_on_product,
    ):
        memberships, intermediates, mutual_info = (
            _initialize_memberships(purchases, columns),
            [],
            0.0,
        )
        for _ in range(max_iterations):
            counts, totals = _aggregate_group_purchases(
                join_on_customer(memberships), columns
            )
            release_materialized(*intermediates)
            intermediates, probs = [counts], _compute_product_probabilities(
                counts, totals, columns
            )
            memberships = _estimate_memberships(
                join_on_product(_to_log_probabilities(probs, columns)), columns
            )
            previous_mutual_info, mutual_info = (
                mutual_info,
                _compute_mutual_information(totals, columns),
            )
            if mutual_info - previous_mutual_info <= _TOLERANCE * mutual_info:
                break
        group = argmax(columns).alias("group")
        buyers = materialize(memberships.select("customer_id", "bought", group))
    rankings = _rank_products(probs, columns)
    release_materialized(*intermediates)
    return _select_top_unpurchased(buyers, rankings, purchases, count)


def _initialize_memberships(purchases: DataFrame, columns: list[str]) -> DataFrame:
    """Initialise memberships with deterministic noise to break the symmetry between groups."""
    noise = {
        name: expr(f"xxhash64(customer_id, '{name}') % 1000 / 500") for name in columns
    }
    buyers = purchases.groupBy("customer_id").agg(F.count("*").alias("bought"))
    return softmax(buyers.withColumns(noise), columns)


def _aggregate_group_purchases(
    purchases: DataFrame, columns: list[str]
) -> tuple[DataFrame, dict]:
    """Return each product's weighted purchases per group and `overall`, plus the grand totals.

    A customer's total weight is the square root of their purchase count, so that a catch-all
    account cannot dominate a group.
    """
    counts = (
        purchases.withColumn("weight", 1 / sqrt("bought"))
        .groupBy("product_key")
        .agg(
            F.sum("weight").alias("overall"),
            *(expr(f"sum(weight * {c}) {c}") for c in columns),
        )
    )
    entropy_term = expr(
        " + ".join(f"{c} * ln(overall / ({c} + 1e-30))" for c in columns)
    )
    observation = Observation()
    sums = [total(name).alias(name) for name in ["overall", *columns]]
    observed = counts.observe(observation, *sums, total(entropy_term).alias("surprise"))
    return (
        materialize(observed.withColumns({c: col(c).cast("float") for c in columns})),
        observation.get,
    )


def _compute_mutual_information(totals: dict, columns: list[str]) -> float:
    """Compute the mutual information between a purchase's product and its buyer's group."""
    overall = max(totals["overall"], 1e-9)
    entropy = sum(
        totals[c] * math.log(overall / totals[c]) for c in columns if totals[c]
    )
    return (entropy - totals["surprise"]) / overall


def _compute_product_probabilities(
    counts: DataFrame, totals: dict, columns: list[str]
) -> DataFrame:
    """Compute each product's share of each group's purchases, smoothed by overall popularity."""
    share = {
        name: col(name) / max(totals[name], 1e-9) for name in ["overall", *columns]
    }
    popularity = _POPULARITY_WEIGHT * share["overall"]
    smoothed = {
        name: (1 - _POPULARITY_WEIGHT) * share[name] + popularity for name in columns
    }
    return counts.withColumns(smoothed).drop("overall")


def _to_log_probabilities(probs: DataFrame, columns: list[str]) -> DataFrame:
    return probs.withColumns({name: log(name).cast("float") for name in columns})


def _estimate_memberships(log_probs: DataFrame, columns: list[str]) -> DataFrame:
    """Estimate each customer's group membership probabilities from their purchases (E-step)."""
    log_likelihoods = log_probs.groupBy("customer_id").agg(
        F.count("*").alias("bought"), *(F.sum(name).alias(name) for name in columns)
    )
    return softmax(log_likelihoods, columns)


def _rank_products(probs: DataFrame, columns: list[str]) -> DataFrame:
    """Rank products within each group, returning `score` and a `place` struct of group and rank."""
    # Round to single precision to mask floating-point differences caused by summation order.
    rounded = array(*columns).cast("array<float>").cast("array<double>")
    scores = probs.select("product_key", posexplode(rounded).alias("group", "score"))
    order = [desc("score"), asc("product_key")]
    ranked = add_running_totals(scores, order, {"rank": lit(1)}, ["group"])
    return ranked.select(struct("group", "rank").alias("place"), "product_key", "score")


def _select_top_unpurchased(
    buyers: DataFrame, rankings: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` products that each customer has not bought.

    For a customer who bought n products, only the first n + `count` ranks need to be checked.
    """
    max_rank = col("bought") + count
    first_rank = col("first")
    last_rank = least(first_rank + _RANKS_PER_ROW - 1, max_rank)
    candidate_ranks = (
        buyers.withColumn(
            "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition("customer_id", "first")
        .withColumn("rank", explode(sequence(first_rank, last_rank)))
        .select("customer_id", struct("group", "rank").alias("place"))
    )
    unpurchased = join_dimension(candidate_ranks, rankings, "place", "inner").join(
        purchases, ["customer_id", "product_key"], "left_anti"
    )
    top_products = get_top_n_per_key(
        unpurchased, ["customer_id"], [col("place.rank")], count, "position"
    )
    return top_products.select("customer_id", "position", "product_key", "score")

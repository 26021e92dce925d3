"""Market basket analysis: frequent pairs and itemsets with exact support counts."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from smeltery.operators.joins import join_dimension
from smeltery.operators.shaping import collect_sorted_sets, union_by_name
from smeltery.operators.skew import HotKeys
from smeltery.sources.scratch import (
    materialize,
    release_materialized,
    short_lived_steps,
)

# A basket with more rows than this is considered wide and is split into blocks of about this size.
_BLOCK_SIZE = 256
# Maximum number of wide baskets indexed instead of expanded; bounds each item's posting list.
_MAX_SET_ASIDE = 4096


@dataclass(frozen=True)
class Baskets:
    """(`basket`, `item`) rows, the number of `blocks` per wide basket, and the total basket count."""

    rows: DataFrame
    wide: DataFrame
    count: int


def build_baskets(df: DataFrame, basket_column: str, item_column: str) -> Baskets:
    """Build baskets from rows with a non-null id and item. Duplicates do not affect support."""
    rows = df.select(basket_column, item_column).toDF("basket", "item").dropna()
    observation = Observation()
    sizes = rows.groupBy("basket").agg(ceil(F.count("*") / _BLOCK_SIZE).alias("blocks"))
    wide = materialize(
        sizes.observe(observation, F.count("blocks").alias("count")).filter(
            "blocks > 1"
        )
    )
    return Baskets(rows, wide, observation.get["count"])


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Find pairs of items that co-occur in at least `min_support` baskets.

    Returns `item_a` < `item_b`, the pair's `support`, and each item's own `support_a` and
    `support_b`. Three optimisations bound the work while keeping the result exact:

    - Infrequent items are pruned first.
    - The widest baskets go into an inverted index instead of being expanded into pairs, and the
      index is queried for pairs found elsewhere. Candidates that are frequent in these baskets
      alone come from `_regroup_wide_baskets`.
    - Expanded baskets are split into blocks that are processed by different tasks.
    """
    blocks = _build_frequent_item_blocks(baskets, min_support)
    supports = blocks.select(explode("items").alias("item")).groupBy("item").count()
    pairs = _count_pairs(blocks, min_support)
    return _join_item_columns(pairs, supports.toDF("item", "support"), probe=pairs)


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Find every sorted `itemset` of two or more items with a `support` of at least `min_support`.

    Itemsets grow by one item per iteration. Each occurrence carries its candidate extensions: the
    later items in its basket that form a frequent pair with every item in the set. Candidate
    lists contain only frequent items, so a `min_support` proportional to the number of baskets
    bounds their length regardless of basket size.
    """
    blocks = _build_frequent_item_blocks(baskets, min_support)
    pairs = _count_pairs(blocks, min_support)
    extensions = (
        pairs.groupBy("item_a").agg(collect_list("item_b")).toDF("item", "partners")
    )
    results = [pairs.select(array("item_a", "item_b").alias("itemset"), "support")]

    paired_items = results[0].select(explode("itemset").alias("item"))
    wide_baskets = (
        _explode_items(blocks.filter("blocks > 1"))
        .join(paired_items, "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    full_baskets = union_by_name([blocks.filter("blocks = 1"), wide_baskets]).filter(
        size("items") > 2
    )
    seeds = full_baskets.selectExpr(
        "array() as itemset", "items as rest", "1 as copies"
    )
    singletons = _merge_duplicate_occurrences(
        _extend_itemsets(seeds, extensions).filter(size("rest") > 1)
    )
    frontier = _merge_duplicate_occurrences(
        _extend_itemsets(singletons, extensions).filter(size("rest") > 0)
    )
    release_materialized(blocks, singletons)
    while not frontier.isEmpty():
        candidates = _extend_itemsets(frontier, extensions)
        supports = candidates.groupBy("itemset").agg(F.sum("copies").alias("support"))
        results.append(materialize(supports.filter(col("support") >= min_support)))
        extendable = candidates.filter(size("rest") > 0)
        frequent = join_dimension(extendable, results[-1], "itemset", "left_semi")
        previous_frontier = frontier
        frontier = _merge_duplicate_occurrences(frequent)
        release_materialized(previous_frontier)
    release_materialized(frontier)
    return union_by_name(results)


def _build_frequent_item_blocks(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the sorted `items` per basket `block`, pruning those with under `min_support` rows."""
    counts = baskets.rows.groupBy("item").count()
    frequent = materialize(counts.filter(col("count") >= min_support).select("item"))
    rows = join_dimension(baskets.rows, frequent, "item", "left_semi")
    blocks = materialize(
        _group_into_blocks(
            join_dimension(rows, baskets.wide, "basket", probe=baskets.rows)
        )
    )
    release_materialized(frequent)
    return blocks


def _group_into_blocks(rows: DataFrame) -> DataFrame:
    with_block = rows.fillna({"blocks": 1}).withColumn(
        "block", pmod(xxhash64("item"), "blocks")
    )
    return collect_sorted_sets(
        with_block, ["basket", "blocks", "block"], col("item"), "items"
    )


def _count_pairs(blocks: DataFrame, min_support: int) -> DataFrame:
    """Count co-occurrences and materialize the frequent pairs with their `support`."""
    widths = (
        blocks.filter("blocks > 1")
        .groupBy("basket")
        .agg(F.sum(size("items")).alias("n"))
    )
    widest = widths.orderBy(desc("n"), "basket").limit(_MAX_SET_ASIDE)
    basket_number = row_number().over(Window.orderBy("n", "basket")).alias("number")
    with short_lived_steps() as step:
        indexed_baskets = step(widest.select("basket", basket_number))
        blocks = join_dimension(blocks, indexed_baskets, "basket")
        cooccurrences = _meetings(blocks.filter("number is null")).withColumn(
            "support", lit(1)
        )
        inverted_index = step(
            collect_sorted_sets(
                _explode_items(blocks.dropna()), ["item"], col("number"), "held"
            )
        )
        if groups := _regroup_wide_baskets(inverted_index, min_support, step):
            cooccurrences = cooccurrences.union(
                _meetings(groups).withColumn("support", lit(0))
            )
        pairs = cooccurrences.groupBy("item_a", "item_b").agg(
            F.sum("support").alias("support")
        )
        if not inverted_index.isEmpty():
            indexed_support = zeroifnull(
                array_size(array_intersect("held_a", "held_b"))
            )
            pairs = _join_item_columns(
                pairs, inverted_index, probe=cooccurrences
            ).select(
                "item_a", "item_b", (col("support") + indexed_support).alias("support")
            )
        return materialize(pairs.filter(col("support") >= min_support))


def _regroup_wide_baskets(
    inverted_index: DataFrame, min_support: int, step: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Group items so that any two sharing `min_support` indexed baskets have a group in common.

    Uses prefix filtering: items are grouped by the first basket they could share with another
    item, then by the first two, and so on, always leaving enough later baskets to reach the
    support. Longer prefixes give more but smaller groups, and are used while they reduce the
    number of candidate pairs. Returns the groups as blocks, or None if there are no candidates.
    """
    members = inverted_index.select("item", lit("").alias("basket"), "held")
    best, min_cost = None, math.inf
    for remaining in range(min_support - 1, -1, -1):
        prefix = F.slice("held", 1, greatest(size("held") - remaining, lit(0)))
        extended = members.select("*", posexplode(prefix)).select(
            "item",
            concat_ws(" ", "basket", "col").alias("basket"),
            F.slice("held", col("pos") + 2, size("held")).alias("held"),
        )
        sizes = step(extended.groupBy("basket").count().filter("count > 1"))
        cost = sizes.agg(F.sum(F.pow("count", 2))).first()[0]
        if cost is None:
            return None
        if cost >= min_cost:
            break
        members = best = join_dimension(extended, sizes, "basket", "inner")
        min_cost = cost
        if members.agg(F.sum(size("held") - remaining + 1)).first()[0] >= cost:
            break
    return step(
        _group_into_blocks(best.withColumn("blocks", ceil(col("count") / _BLOCK_SIZE)))
    )


def _meetings(blocks: DataFrame) -> DataFrame:
    """Return one row per co-occurrence of two items in a basket, with `item_a` < `item_b`."""
    later_items = F.slice("items", col("position") + 2, size("items"))
    exploded = blocks.select("items", posexplode("items").alias("position", "item_a"))
    within_blocks = exploded.select("item_a", explode(later_items).alias("item_b"))
    replicated = blocks.filter("blocks > 1").select(
        "basket", "block", explode(sequence(lit(0), col("blocks") - 1)), "items"
    )
    across_blocks = (
        replicated.toDF("basket", "i", "j", "left")
        .filter("i < j")
        .join(replicated.toDF("basket", "j", "i", "right"), ["basket", "i", "j"])
        .select(explode("left").alias("x"), "right")
        .select("x", explode("right").alias("y"))
    )
    return within_blocks.union(
        across_blocks.select(least("x", "y"), greatest("x", "y"))
    )


def _join_item_columns(
    pairs: DataFrame, item_attributes: DataFrame, probe: DataFrame
) -> DataFrame:
    """Join `item_attributes` to both sides of each pair, with the suffixes _a and _b."""
    hot_keys = HotKeys(probe, "item_a", "item_b")
    for side in "ab":
        key, *added_columns = (f"{column}_{side}" for column in item_attributes.columns)
        joined = join_dimension(
            pairs, item_attributes.toDF(key, *added_columns), key, probe=hot_keys
        )
        pairs = joined.select(*pairs.columns, *added_columns)
    return pairs


def _explode_items(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("item", explode("items")).drop("items")


def _extend_itemsets(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each itemset occurrence with each of its remaining candidate items."""
    extended = join_dimension(
        occurrences.withColumn("item", explode("rest")), extensions, "item"
    )
    return extended.select(
        concat("itemset", array("item")).alias("itemset"),
        array_intersect("partners", "rest").alias("rest"),
        "copies",
    )


def _merge_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Merge duplicate occurrences so that identical baskets are extended only once."""
    return materialize(
        occurrences.groupBy("itemset", "rest").agg(F.sum("copies").alias("copies"))
    )

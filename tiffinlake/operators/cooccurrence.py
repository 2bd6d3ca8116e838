"""Exact co-occurrence counts for item pairs that meet a minimum support.

A basket of n items yields O(n^2) pairs, so prefix filtering keeps large baskets out of pair
generation (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). Each item
defers its `min_support - 1` largest baskets. A pair that shares `min_support` baskets is still
generated from the smallest of them, and its deferred baskets are then checked by lookup. No basket
is truncated or skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinlake.functions.numbers import zero_if_null
from tiffinlake.operators.joins import semi_join, lacking_keys, inner_lookup
from tiffinlake.operators.rows import top_per_key
from tiffinlake.storage.scratch import materialize

_PAIR = ("item_a", "item_b")


def frequent_pairs(
    basket_items: DataFrame, min_support: int, size_threshold: int = 256
) -> DataFrame:
    """Return the item pairs that occur together in at least `min_support` baskets.

    The result has `item_a`, `item_b` and the basket count `shared`, with `item_a < item_b`.
    `basket_items` must have distinct, non-null (`basket`, `item`) rows and should be cheap to
    re-read. Baskets above `size_threshold` are treated as large, which affects performance only.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.where(F.col("size") > size_threshold))
    if large_baskets.isEmpty():
        return _count(_count_small_basket_pairs(basket_items)).where(
            F.col("shared") >= min_support
        )

    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_support)
    )
    with_size = inner_lookup(basket_items, large_baskets, ["basket"])
    large_basket_items = materialize(semi_join(with_size, frequent_items, ["item"]))
    deferred = top_per_key(
        large_basket_items,
        ["item"],
        [F.desc("size"), "basket"],
        min_support - 1,
        "rank",
    )
    pairs = _count_small_basket_pairs(
        lacking_keys(basket_items, large_baskets, ["basket"])
    ).unionByName(
        _count_large_basket_pairs(
            lacking_keys(large_basket_items, deferred, ["basket", "item"]),
            size_threshold,
        )
    )
    candidates = materialize(_count(pairs))
    deferred_counts = _count(
        _find_deferred_cooccurrences(candidates, deferred, large_basket_items)
    )
    return (
        candidates.join(
            deferred_counts.withColumnRenamed("shared", "further"), list(_PAIR), "left"
        )
        .select(*_PAIR, (F.col("shared") + zero_if_null("further")).alias("shared"))
        .where(F.col("shared") >= min_support)
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("shared"))


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate pairs from baskets known to be small, so they can be counted map-side."""
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("index", "item_a"))
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _count_large_basket_pairs(
    basket_items: DataFrame, items_per_salt: int
) -> DataFrame:
    """Pair the remaining items of large baskets, salting the join to spread each across tasks."""
    num_salts = F.ceil(F.col("size") / items_per_salt)
    left = basket_items.select(
        "basket", F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("strip"), "item"
    ).withColumnRenamed("item", "item_a")
    right = basket_items.select(
        "basket", F.pmod(F.xxhash64("item"), num_salts).alias("strip"), "item"
    ).withColumnRenamed("item", "item_b")
    return left.join(right, ["basket", "strip"]).where("item_a < item_b").select(*_PAIR)


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that either item deferred."""
    matches = []
    for deferred_col, other_col in (_PAIR, reversed(_PAIR)):
        deferred_items = deferred.select("basket", F.col("item").alias(deferred_col))
        other_items = basket_items.select("basket", F.col("item").alias(other_col))
        probes = candidates.join(deferred_items, deferred_col)
        matches.append(
            semi_join(probes, other_items, ["basket", other_col]).select(
                "basket", *_PAIR
            )
        )
    return matches[0].union(matches[1]).distinct()

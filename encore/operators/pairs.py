"""Counting pairs of items bought together in the same basket.

A basket of ``k`` distinct items holds ``k * (k - 1) / 2`` pairs.  Baskets are turned into sorted item sets, and
identical sets are counted first, so a common composition is one weighted row.  A basket of very many items never becomes one
array: it is cut into blocks, and its pairs come from each block and from every two of its blocks, a row at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import lookup_join
from encore.sources.checkpoints import cut_lineage

DEFAULT_MAX_ITEMS = 256


def basket_items(items: DataFrame, basket: str, item: str) -> DataFrame:
    """Distinct (basket, item) rows with a non-NULL item."""
    return items.where(F.col(item).isNotNull()).select(basket, item).distinct()


def basket_sets(items: DataFrame, basket: str, item: str) -> DataFrame:
    """One row per basket: ``items``, the sorted distinct non-NULL items in it.

    Only for baskets whose item count is bounded, such as genres per invoice
    (at most one entry per genre).
    """
    return (items.where(F.col(item).isNotNull())
            .groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items")))


def set_counts(sets: DataFrame) -> DataFrame:
    """(items, baskets): how many baskets hold each distinct item set; combined map-side."""
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))


def weighted_pair_counts(counted: DataFrame, left: str = "item_1", right: str = "item_2",
                         out: str = "together") -> DataFrame:
    """Pair counts from (items, baskets) rows: each distinct set adds its weight to its pairs."""
    # One plain explode for each side stays in generated code, which nested array functions do not.
    firsts = counted.select(F.posexplode("items").alias("_at", "_a"), "items", "baskets")
    both = firsts.select("_a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("_b"), "baskets")
    return both.groupBy(F.col("_a").alias(left), F.col("_b").alias(right)).agg(F.sum("baskets").alias(out))


def pair_counts(sets: DataFrame, left: str = "item_1", right: str = "item_2", out: str = "together") -> DataFrame:
    """Number of baskets holding each unordered pair of different items, ``left < right``.

    ``sets`` comes from :func:`basket_sets`; identical sets are counted once
    with their weight before any pair is emitted.
    """
    return weighted_pair_counts(set_counts(sets), left, right, out)


def top_pairs(items: DataFrame, basket: str, item: str, n: int, left: str = "item_1", right: str = "item_2",
              out: str = "together", max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """The ``n`` unordered item pairs held by the most baskets, ties by ``left`` then ``right``."""
    # Read for the basket sizes and for the pairs: written once.
    counted = block_pair_counts(cut_lineage(basket_items(items, basket, item)), basket, item, max_items).toDF(left, right, out)
    return counted.orderBy(F.desc(out), left, right).limit(n)


def block_pair_counts(items: DataFrame, basket: str, item: str, max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """(a, b, together): how many baskets hold each pair of items with ``a < b``, for all pairs.

    ``items`` holds each (basket, item) once.  A basket of more than ``max_items`` items is cut into blocks of about
    that many, and every two of its blocks are one row, so no row is large however large the basket.
    """
    sizes = items.groupBy(basket).agg(F.count(F.lit(1)).alias("_k"))
    large = cut_lineage(sizes.where(F.col("_k") > max_items).select(basket, F.ceil(F.col("_k") / max_items).alias("_blocks")))
    dealt = lookup_join(items.select(basket, item), large, basket, how="left")
    block = F.coalesce(F.pmod(F.xxhash64(item), F.col("_blocks")), F.lit(0))
    blocks = dealt.groupBy(basket, block.alias("_block"), (F.col("_blocks") > 1).alias("_cut")).agg(F.array_sort(F.collect_list(item)).alias("items"))
    inside = weighted_pair_counts(set_counts(blocks), "a", "b", "together")
    if large.isEmpty():
        return inside
    left = blocks.where("_cut").select(basket, F.col("_block").alias("_b1"), F.col("items").alias("_x"))
    right = blocks.where("_cut").select(basket, F.col("_block").alias("_b2"), F.col("items").alias("_y"))
    across = left.join(right, basket).where(F.col("_b1") < F.col("_b2")).select(F.explode("_x").alias("_x"), "_y").select("_x", F.explode("_y").alias("_y"))
    between = across.groupBy(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b")).agg(F.count(F.lit(1)).alias("together"))
    return inside.unionByName(between).groupBy("a", "b").agg(F.sum("together").alias("together"))

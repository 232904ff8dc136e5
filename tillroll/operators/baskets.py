"""Basket analysis: items and categories bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean
from tillroll.operators.reports import attach_scalar


def order_baskets(sales: DataFrame, item: str = "item_id") -> DataFrame:
    """One row per order (feed, order_id) with the distinct non-NULL values of ``item``."""
    return sales.groupBy("feed", "order_id").agg(F.collect_set(item).alias("items"))


def frequent_itemsets(sales: DataFrame, min_support: float = 0.002, max_size: int = 3) -> DataFrame:
    """Sets of up to ``max_size`` items contained in at least ``min_support`` of all orders.

    Mined with Spark's parallel FP-Growth, which grows conditional trees per item
    shard instead of listing every pair of items of an order.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = order_baskets(sales).select(F.array_sort("items").alias("items"))
    n_orders = baskets.agg(F.count(F.lit(1)).alias("total_orders"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") <= max_size)
    out = attach_scalar(sets, n_orders)
    return out.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("n_orders"),
        (F.col("freq") / F.col("total_orders")).cast("double").alias("support"),
    )


def category_pairs_in_baskets(sales: DataFrame) -> DataFrame:
    """Co-occurrence, support and lift of category pairs within orders.

    Orders are first reduced to their set of category names and then counted per
    distinct set, so pairs are formed once per distinct combination of a small
    catalogue (weighted by how many orders share it), never once per order.
    """
    per_order = sales.groupBy("feed", "order_id").agg(
        F.array_sort(F.collect_set(clean("category"))).alias("cats")
    )
    sets = per_order.groupBy("cats").agg(F.count(F.lit(1)).alias("weight"))
    n_orders = sets.agg(F.sum("weight").alias("total_orders"))
    singles = sets.select(F.explode("cats").alias("category"), "weight").groupBy("category").agg(
        F.sum("weight").alias("n_with")
    )
    pair_list = F.filter(
        F.flatten(F.transform("cats", lambda a: F.transform("cats", lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda p: p["a"] < p["b"],
    )
    pairs = sets.select(F.explode(pair_list).alias("p"), "weight").groupBy(
        F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")
    ).agg(F.sum("weight").alias("n_orders"))
    a = singles.select(F.col("category").alias("category_a"), F.col("n_with").alias("n_a"))
    b = singles.select(F.col("category").alias("category_b"), F.col("n_with").alias("n_b"))
    joined = attach_scalar(pairs.join(a, "category_a").join(b, "category_b"), n_orders)
    total = F.col("total_orders").cast("double")
    support = F.col("n_orders") / total
    return joined.select(
        "category_a", "category_b", F.col("n_orders").cast("bigint"),
        support.alias("support"),
        (support / ((F.col("n_a") / total) * (F.col("n_b") / total))).alias("lift"),
    )

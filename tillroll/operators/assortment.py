"""Which products carry the business: classes by share of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean
from tillroll.operators.reports import attach_scalar, revenue
from tillroll.operators.running import with_total_below


def product_abc_classes(sales: DataFrame, a_below: float = 0.8, b_below: float = 0.95) -> DataFrame:
    """Class A, B or C of every product, by the share of revenue that products with more revenue have.

    Products are told apart by their upper-cased name, across feeds.  Those that earn the same get the same class, and those
    that earn nothing are in class C without a share.
    """
    products = sales.groupBy(clean("item_name").alias("product_name")).agg(F.coalesce(revenue(), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    earning = products.where("revenue > 0")
    levels = earning.groupBy("revenue").agg(F.sum("revenue").alias("earned")).withColumn("_order", -F.col("revenue")).withColumn("_all", F.lit(1))
    above = with_total_below(levels, ["_all"], "_order", "earned")
    shares = attach_scalar(above, earning.agg(F.sum("revenue").alias("_total"))).select(
        "revenue", (F.col("below").cast("double") / F.col("_total").cast("double")).alias("share_above"))
    share = F.col("share_above")
    return products.join(shares, "revenue", "left").select(
        "product_name", "revenue", "share_above", F.when(share < a_below, "A").when(share < b_below, "B").otherwise("C").alias("abc_class"))

"""Totals over ordered values, without sorting a whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def with_total_below(values: DataFrame, group: list[str], order: str, amount: str) -> DataFrame:
    """Add ``below``: the sum of ``amount`` over the rows of the same ``group`` whose ``order`` is smaller.

    ``order`` must not repeat within a group.  Rows are dealt out in ranges of the order; each range adds up its own rows,
    and the totals of the ranges before it, a row for each range and group, are joined to them.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Range bounds are sampled anew by every evaluation, so the ranges are stored before they are used twice.
    dealt = values.repartitionByRange(ranges, *group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier_rows = Window.partitionBy("_range", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    before = dealt.groupBy("_range", *group).agg(F.sum(amount).alias("_in_range")).select(
        "_range", *group, F.coalesce(F.sum("_in_range").over(earlier_ranges), none).alias("_before"))
    within = dealt.withColumn("_within", F.coalesce(F.sum(amount).over(earlier_rows), none))
    return within.join(before, ["_range", *group]).withColumn("below", F.col("_before") + F.col("_within")).drop(
        "_range", "_before", "_within")

"""Approximate aggregates for dashboards: distinct customers, price quantiles, best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(rows_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct client ids per feed and sale month.

    Distinct counting needs no de-duplication of resent rows, so this reads the
    delivered rows directly and merges HyperLogLog sketches map-side.
    """
    parts = []
    for feed_name, rows in rows_by_feed.items():
        dated = rows.where(F.col("client_id").isNotNull() & F.col("sales_date").isNotNull())
        parts.append(
            dated.groupBy(F.lit(feed_name).alias("feed"), F.date_format(F.col("sales_date").cast("date"), "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("client_id", DISTINCT_RSD).cast("double").alias("approx_customers"))
        )
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def approx_sale_price_quantiles(sales: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of unit sale price per category, from a quantile sketch."""
    priced = sales.where(F.col("sale_price").isNotNull())
    agg = priced.groupBy(F.coalesce(F.upper("category"), F.lit("n. a.")).alias("category_name")).agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx(F.col("sale_price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "category_name", "n_prices",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_top_items(sales: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Items with at least ``min_share`` of a month's lines, with their line counts.

    A hash aggregate per (month, item) already combines map-side, so the shuffle
    carries at most one row per item and month per task; the counts it returns are
    exact, which is within any error bound a sketch would allow.
    """
    dated = sales.where(F.col("item_id").isNotNull() & F.col("event_dt").isNotNull())
    per_item = dated.groupBy(F.date_format("event_dt", "yyyy-MM").alias("month"), "item_id").agg(
        F.count(F.lit(1)).alias("approx_lines")
    )
    month = Window.partitionBy("month")
    with_total = per_item.withColumn("n_month_lines", F.sum("approx_lines").over(month))
    return with_total.where(F.col("approx_lines") >= F.lit(min_share) * F.col("n_month_lines")).select(
        "month", "item_id", "approx_lines", F.col("n_month_lines").cast("bigint")
    )

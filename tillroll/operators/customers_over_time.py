"""How customers behave over time: return in later months, and moves between segments.

Customers are told apart per feed; sales without a customer or a date do not count.  Each customer's lines are first added
up per month or quarter, so what is kept per customer is bounded by the calendar, however much they bought.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports import attach_scalar, revenue
from tillroll.operators.running import with_total_below

CUSTOMER = ["feed", "client_id"]


def _purchases(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("client_id").isNotNull() & F.col("event_dt").isNotNull())


def _spent() -> Column:
    return F.coalesce(revenue(), F.lit(0)).cast("decimal(20,2)")


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase: how many of these customers bought in each later month, and for how much.

    Every month up to the feed's latest sale has a row, whether anybody came back or not.
    """
    month = F.year("event_dt") * 12 + F.month("event_dt") - 1
    active = _purchases(sales).groupBy(*CUSTOMER, month.alias("month")).agg(_spent().alias("spent"))
    joined = active.withColumn("cohort", F.min("month").over(Window.partitionBy(*CUSTOMER)))
    came = joined.groupBy("feed", "cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("n_active"), F.sum("spent").alias("revenue"))
    sizes = came.where("months_since = 0").select("feed", "cohort", F.col("n_active").alias("cohort_size"))
    latest = active.groupBy("feed").agg(F.max("month").alias("latest"))
    grid = sizes.join(latest, "feed").withColumn("months_since", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort"))))
    counted = F.coalesce("n_active", F.lit(0)).cast("long")
    return grid.join(came, ["feed", "cohort", "months_since"], "left").select(
        "feed", F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "cohort_size", counted.alias("n_active"), (counted / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def customer_standings(sales: DataFrame) -> DataFrame:
    """Every customer at the end of each quarter since their first purchase: latest purchase, orders and spending so far."""
    quarter = (F.year("event_dt") * 4 + F.quarter("event_dt") - 1).alias("quarter")
    bought = _purchases(sales).select(*CUSTOMER, quarter, "event_dt", "order_id", "total_price")
    sums = bought.groupBy(*CUSTOMER, "quarter").agg(F.max("event_dt").alias("latest"), _spent().alias("spent"))
    # An order counts from the quarter of its first line on.
    first = bought.where("order_id is not null").groupBy(*CUSTOMER, "order_id").agg(F.min("quarter").alias("quarter"))
    orders = first.groupBy(*CUSTOMER, "quarter").agg(F.count("*").alias("orders"))
    by_time = Window.partitionBy(*CUSTOMER).orderBy("quarter")
    so_far = sums.join(orders, [*CUSTOMER, "quarter"], "left").select(
        *CUSTOMER, "quarter", F.max("latest").over(by_time).alias("latest"), F.sum(F.coalesce("orders", F.lit(0))).over(by_time).alias("orders"),
        F.sum("spent").over(by_time).alias("spent"), F.lead("quarter").over(by_time).alias("next"))
    known = attach_scalar(so_far, sums.agg(F.max("quarter").alias("last")))
    until = F.coalesce(F.col("next") - 1, "last")
    return known.select(
        *CUSTOMER, F.explode(F.sequence("quarter", until)).alias("quarter"), F.unix_date("latest").cast("decimal(30,2)").alias("R"),
        F.col("orders").cast("decimal(30,2)").alias("F"), F.col("spent").cast("decimal(30,2)").alias("M"))


def _scores(standings: DataFrame) -> DataFrame:
    """Add each customer's ``segment``: a digit from 1 to 3 for each measure, by how many customers have a smaller value.

    A digit is one more than three times that share, rounded down.  It rises at two values, which are found from the counts
    of the different values; customers are then compared with these two.
    """
    period = ["feed", "quarter"]
    sized = standings
    for measure in "RFM":
        counts = standings.groupBy(*period, F.col(measure).alias("value")).agg(F.count("*").alias("n"))
        total = counts.groupBy(*period).agg(F.sum("n").alias("total"))
        placed = with_total_below(counts, period, "value", "n").join(total, period)
        third = lambda k: F.min(F.when(3 * F.col("below") >= k * F.col("total"), F.col("value")))
        steps = placed.groupBy(*period).agg(third(1).alias("second"), third(2).alias("third"))
        passed = lambda step: F.coalesce(F.col(measure) >= F.col(step), F.lit(False)).cast("int")
        sized = sized.join(steps, period).withColumn(f"_{measure}", 1 + passed("second") + passed("third")).drop("second", "third")
    return sized.withColumn("segment", F.concat(*(F.col(f"_{measure}").cast("string") for measure in "RFM")))


def customer_segment_migration(sales: DataFrame) -> DataFrame:
    """Customers per quarter by their segment a quarter earlier and their segment now; ``new`` had none."""
    segments = _scores(customer_standings(sales))
    before = F.lag("segment").over(Window.partitionBy(*CUSTOMER).orderBy("quarter"))
    moves = segments.select("feed", "quarter", F.coalesce(before, F.lit("new")).alias("from_segment"), F.col("segment").alias("to_segment"))
    counted = moves.groupBy("feed", "quarter", "from_segment", "to_segment").agg(F.count("*").alias("n_customers"))
    return counted.withColumn("quarter", F.format_string("%04d-%d", F.floor(F.col("quarter") / 4), F.col("quarter") % 4 + 1))

"""What the books said: revenue of each month as it stood at every later month end.

Lines arrive late, and a line that comes again with another value replaces its earlier versions.  A version therefore counts
from the month of its arrival until the month in which a later one arrives.  Each version adds its value in the first of these
months and takes it back in the second, so the standing of a month is a running total of few rows, however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALE_MONTH = ["feed", "sale_month"]


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_name(number: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def _changes(sales: DataFrame) -> DataFrame:
    """Per feed, sale month and month of arrival: lines and revenue that came to count less those that were replaced."""
    amounts = (F.count("*").alias("n"), F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(20,2)").alias("amount"))
    dated = sales.withColumns({"sale_month": _month_number("event_dt"), "arrived": F.unix_micros(F.col("refresh_dt").cast("timestamp")),
                               "since": _month_number("refresh_dt")})
    versions = dated.where("line_id is not null").groupBy(*SALE_MONTH, "line_id", "arrived", "since").agg(*amounts)
    later = Window.partitionBy("feed", "line_id").orderBy("arrived").rangeBetween(1, Window.unboundedFollowing)
    replaced = versions.withColumn("until", F.min("since").over(later)).drop("line_id", "arrived")
    # Lines without an id can't be told to be versions of each other; they all stay.
    lasting = dated.where("line_id is null").groupBy(*SALE_MONTH, "since").agg(*amounts).withColumn("until", F.lit(None).cast("int"))
    counted = replaced.unionByName(lasting).where("sale_month is not null and (until is null or until > since)")
    steps = F.array(
        F.struct(F.col("since").alias("known_month"), F.col("n"), F.col("amount")),
        F.struct(F.col("until").alias("known_month"), (-F.col("n")).alias("n"), (-F.col("amount")).cast("decimal(20,2)").alias("amount")))
    return counted.select(*SALE_MONTH, F.inline(steps)).where("known_month is not null").groupBy(*SALE_MONTH, "known_month").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))


def revenue_as_reported(sales: DataFrame) -> DataFrame:
    """Lines and revenue of every sale month at the end of each month since it had a line, and the change in that month.

    ``sales`` are typed lines (feed, line_id, event_dt, refresh_dt, total_price).  Months without news have rows too, up to the
    feed's latest arrival.  Sales without a date belong to no month, yet replace earlier versions that had one.
    """
    changes = _changes(sales)
    latest = sales.groupBy("feed").agg(F.max("refresh_dt").alias("latest")).select("feed", _month_number("latest").alias("latest"))
    months = changes.groupBy(*SALE_MONTH).agg(F.min("known_month").alias("first")).join(latest, "feed")
    grid = months.select(*SALE_MONTH, F.explode(F.sequence("first", "latest")).alias("known_month"))
    by_time = Window.partitionBy(*SALE_MONTH).orderBy("known_month")
    change = F.coalesce("amount", F.lit(0)).cast("decimal(20,2)")
    standing = grid.join(changes, [*SALE_MONTH, "known_month"], "left").select(
        *SALE_MONTH, "known_month", F.sum(F.coalesce("n", F.lit(0))).over(by_time).alias("n_lines"),
        F.sum(change).over(by_time).cast("decimal(20,2)").alias("revenue"),
        F.when(F.row_number().over(by_time) > 1, change).alias("change"))
    return standing.withColumns({"sale_month": _month_name("sale_month"), "known_month": _month_name("known_month")})

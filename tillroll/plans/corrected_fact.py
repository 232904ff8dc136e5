"""The sales fact in which a corrected line replaces its earlier versions.

A line that comes again with another value is staged as a line of its own.  Lines of one feed with the same id are versions of
one sale; only those that arrived last count.  After a batch has been staged, :func:`publish` looks at the sales that the batch
has lines of, and writes the months anew in which any of their versions lie.  Replaced versions go to a table of their own.

Both tables hold a snapshot of each month per batch that touched it.  The list of published months is written last and says
which snapshot counts, so a job that stops midway changes nothing, and running it again finishes the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lines import repeat_marks, split_by_marks
from tillroll.operators.sales import type_lines
from tillroll.plans.storage import BATCH, Warehouse
from tillroll.plans.warehouse import STAGING, UNDATED, months_side_by_side
from tillroll.schemas import UNKNOWN_SRC_ID

CORRECTED, REPLACED, PUBLISHED = "fct_sales_corrected", "fct_sales_replaced", "mta_published_months"
SALE = ["channel", "line_id"]


def judge_versions(lines: DataFrame) -> DataFrame:
    """Add ``n_replaced`` and ``is_latest`` to ``lines`` (channel, line_id, refresh_dt); lines without an id are always latest."""
    arrivals = lines.where("line_id is not null").groupBy(*SALE, "refresh_dt").agg(F.count("*").alias("n"))
    sales = arrivals.groupBy(*SALE).agg(
        F.max("refresh_dt").alias("_latest"), (F.sum("n") - F.max_by("n", "refresh_dt")).alias("_replaced"))
    return lines.join(sales, SALE, "left").select(
        *lines.columns, F.coalesce("_replaced", F.lit(0)).cast("long").alias("n_replaced"),
        F.coalesce(F.col("refresh_dt") == F.col("_latest"), F.lit(True)).alias("is_latest"))


def _fact_lines(wh: Warehouse, batches: Column) -> DataFrame:
    """Staged lines of both feeds with the values and source ids that the fact has."""
    known = lambda name: F.coalesce(name, F.lit(UNKNOWN_SRC_ID))
    typed = [type_lines(wh.read_all(table).where(batches), feed) for feed, table in STAGING.items()]
    return typed[0].unionByName(typed[1]).select(
        "channel", "line_id", F.col("order_key").alias("order_id"), "event_dt", known("client_id").alias("customer"),
        known("item_id").alias("product"), known("payment_method").alias("payment"), known("store_src_id").alias("store"),
        F.col("delivery_src_id").alias("delivery"), known("emp_id").alias("employee"), "quantity", "sale_price", "total_price",
        "discount", "refresh_dt")


def _published(wh: Warehouse, table: str, before: int) -> DataFrame:
    """The snapshots of ``table`` that count after the batches before ``before``."""
    latest = wh.read_all(PUBLISHED).where(F.col(BATCH) < before).groupBy("sale_month").agg(F.max(BATCH).alias(BATCH))
    return wh.read_all(table).join(latest, ["sale_month", BATCH], "left_semi")


def split_versions(new: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``new`` lines that are certainly their sale's only version, and all versions of the other sales that have new lines.

    Most sales come once; their lines are not shuffled.
    """
    known, earlier = new.where("line_id is not null"), old.where("line_id is not null")
    marks = repeat_marks(known, earlier, SALE)
    once, again = split_by_marks(known, marks, SALE)
    replaced = split_by_marks(earlier, marks, SALE)[1].join(again.select(*SALE), SALE, "left_semi")
    return once.unionByName(new.where("line_id is null")), again.unionByName(replaced)


def publish(wh: Warehouse, batch: int) -> None:
    """Bring the corrected fact up to date with the lines that ``batch`` staged."""
    month = F.coalesce(F.date_format("event_dt", "yyyy-MM"), F.lit(UNDATED)).alias("sale_month")
    new = _fact_lines(wh, F.col(BATCH) == batch)
    once, versions = split_versions(new, _fact_lines(wh, F.col(BATCH) < batch))
    once = once.select("*", F.lit(0).cast("long").alias("n_replaced"), month)
    judged = judge_versions(versions).select("*", month).checkpoint()
    months = [row[0] for row in once.select("sale_month").union(judged.select("sale_month")).distinct().collect()]  # bounded by the calendar
    touched = new.where("line_id is not null").select(*SALE).distinct()
    # Staged lines lie by month, so the first snapshots are written from where the lines are read.
    first = not wh.exists(PUBLISHED)
    for table, rows in ((CORRECTED, once.unionByName(judged.where("is_latest").drop("is_latest"))), (REPLACED, judged.where("not is_latest"))):
        if not first:
            others = _published(wh, table, batch).where(F.col("sale_month").isin(months)).join(touched, SALE, "left_anti")
            rows = rows.unionByName(others, allowMissingColumns=True)
        with months_side_by_side(wh.spark):
            wh.write(table, rows, batch, {"sale_month": F.col("sale_month")}, packed=first)
    listed = wh.spark.createDataFrame([(m,) for m in months], "sale_month string")
    wh.write(PUBLISHED, listed, batch)


def corrected_sales(wh: Warehouse) -> DataFrame:
    """The corrected fact as last published."""
    rows = _published(wh, CORRECTED, 1 << 30)
    return rows.withColumn("month", F.date_format("event_dt", "yyyy_MM")).select(
        "channel", "line_id", "order_id", "event_dt", "month", "customer", "product", "payment", "store", "delivery", "employee",
        "quantity", "sale_price", "total_price", "discount", "n_replaced")


def replaced_sales(wh: Warehouse) -> DataFrame:
    """Every version that a later one replaced."""
    return _published(wh, REPLACED, 1 << 30).drop(BATCH, "sale_month", "n_replaced")

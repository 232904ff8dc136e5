"""High-water marks of the incremental load and the staged lines past them.

The mark log is append-only: several rows per (source, target, procedure),
the largest non-NULL mark counts.  A sales mark only ever moves forward, to the
newest refresh time among the lines a load consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import nth_word
from tillroll.schemas import NA, NOTHING_CONSUMED, ONLINE, SALES_PROCEDURE, SALES_TARGET, VIEW_BIRTH_DATE, Feed

TRIPLE = ("source_table_name", "target_table_name", "procedure_name")


def current_load_marks(log: DataFrame) -> DataFrame:
    """One row per (source, target, procedure) with its largest non-NULL mark (NULL if none)."""
    return log.groupBy(*TRIPLE).agg(F.max("latest_load_ts").alias("latest_load_ts"))


def sales_mark(log: DataFrame, feed: Feed, procedure: str | None = SALES_PROCEDURE) -> DataFrame:
    """One-row frame: the feed's sales mark, or NULL when the log has none."""
    rows = log.where((F.col("source_table_name") == feed.source_entity) & (F.col("target_table_name") == SALES_TARGET))
    if procedure is not None:
        rows = rows.where(F.col("procedure_name") == procedure)
    return rows.agg(F.max("latest_load_ts").alias("mark"))


def sales_mark_value(log: DataFrame, feed: Feed, procedure: str | None = SALES_PROCEDURE, default: str | None = NOTHING_CONSUMED):
    """The feed's sales mark as a Python value (a single aggregate), or ``default``."""
    value = sales_mark(log, feed, procedure).first()[0]
    if value is None and default is not None:
        from datetime import datetime

        return datetime.fromisoformat(default)
    return value


def advance_load_marks(log: DataFrame, consumed_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    """The new current marks after a load consumed the given lines.

    Sales triples move to the larger of their mark and the newest consumed
    ``refresh_dt``; every other triple keeps its largest mark.
    """
    current = current_load_marks(log)
    moves = []
    for feed, lines in consumed_by_feed.items():
        moves.append(
            lines.agg(F.max("refresh_dt").alias("consumed")).select(
                F.lit(feed.source_entity).alias("source_table_name"),
                F.lit(SALES_TARGET).alias("target_table_name"),
                F.lit(SALES_PROCEDURE).alias("procedure_name"),
                F.lit(NOTHING_CONSUMED).cast("timestamp_ntz").alias("floor"),
                "consumed",
            )
        )
    moved = moves[0]
    for m in moves[1:]:
        moved = moved.unionByName(m)
    # Both sides are tiny (one row per mark triple); a full outer join keeps triples only one side has.
    joined = current.join(moved, list(TRIPLE), "full_outer")
    return joined.select(
        *TRIPLE,
        F.when(F.col("floor").isNull(), F.col("latest_load_ts"))
        .otherwise(F.greatest(F.coalesce("latest_load_ts", "floor"), F.coalesce("consumed", "floor")))
        .alias("latest_load_ts"),
    )


PENDING_COLUMNS = (
    "id", "order_id", "sales_date", "client_id", "first_name", "last_name", "phone_number", "email", "gender",
    "client_birthdate", "item_id", "item_name", "brand", "category_id", "category", "subcategory_id", "subcategory",
    "shop_name", "shop_address", "shop_online_address", "shop_email", "province_id", "province", "town_id", "town",
    "district_id", "district", "payment_method", "delivery_address", "delivery_method", "delivery_fee",
    "retail_price", "quantity", "sale_price", "emp_id", "emp_first_name", "emp_last_name", "emp_email",
    "emp_phone_number", "emp_gender",
)


def pending_layout(lines: DataFrame, feed: Feed) -> DataFrame:
    """Staged lines of one feed in the common 40-column text layout, nothing upper-cased."""
    na = F.lit(NA)
    if feed is ONLINE:
        fill = {c: na for c in ("phone_number", "shop_name", "shop_address", "emp_id", "emp_first_name",
                                "emp_last_name", "emp_email", "emp_phone_number", "emp_gender")}
    else:
        fill = {c: na for c in ("email", "shop_online_address", "shop_email", "delivery_address", "delivery_method")}
        fill["first_name"] = nth_word("fullname", 1)
        fill["last_name"] = nth_word("fullname", 2)
        fill["client_birthdate"] = F.lit(VIEW_BIRTH_DATE)
        fill["delivery_fee"] = F.lit(None).cast("string")
    cols = [fill.get(c, F.col(c) if c in feed.columns else na).alias(c) for c in PENDING_COLUMNS]
    return lines.select(*cols, "refresh_dt", F.lit(feed.source_entity).alias("source_entity"))


def past_mark(lines: DataFrame, mark) -> DataFrame:
    """Lines with refresh_dt strictly after ``mark`` (a scalar); none when the mark is None.

    The mark is a literal, so the comparison is pushed into the Parquet scan and
    skips row groups whose refresh times are all older.
    """
    if mark is None:
        return lines.where(F.lit(False))
    return lines.where(F.col("refresh_dt") > F.lit(mark).cast("timestamp_ntz"))

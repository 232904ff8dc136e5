"""Type-2 employee history.

Cashier attributes arrive on every in-store line.  Batches (one per arrival) are
merged in order: per batch, an employee's latest line gives their attributes;
if they differ from the active version (NULL equal to NULL), the active version
is closed at the batch's load time and a new one opens.  An employee with no
version gets one.  Employees absent from a batch stay as they are.  All versions
of an employee share one durable key.

Many batches are merged in one pass: per employee, the batch attributes are
ordered by load time and compared with the previous batch (the active version
before the first), which is exactly the sequential merge because an
employee's state after any batch they appear in is that batch's attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import null_safe_differs
from tillroll.operators.keys import assign_keys, max_key
from tillroll.schemas import NA, OFFLINE, OPEN_END

ATTRIBUTES = ("first_name", "last_name", "email", "phone_number", "gender")

HISTORY_DDL = (
    "employee_id bigint, first_name string, last_name string, email string, phone_number string, "
    "gender string, start_dt timestamp_ntz, end_dt timestamp_ntz, is_active boolean, "
    "employee_src_id string, source_system string, source_entity string, insert_dt date, update_dt date"
)


def _latest_order() -> list[Column]:
    # Ascending (sales_date, id) with NULLs last; the latest line is the maximum.
    return [
        F.col("sales_date").isNull(), F.col("sales_date"),
        F.col("id").isNull(), F.col("id"),
    ]


def employee_batches(offline_rows: DataFrame, load_time: str) -> DataFrame:
    """One row per (employee, batch) with the attributes of the employee's latest line in it."""
    attrs = {
        "first_name": F.coalesce(F.upper("emp_first_name"), F.lit(NA)),
        "last_name": F.coalesce(F.upper("emp_last_name"), F.lit(NA)),
        "email": F.coalesce(F.upper("emp_email"), F.lit(NA)),
        "phone_number": F.coalesce(F.col("emp_phone_number"), F.lit(NA)),
        "gender": F.coalesce(F.upper("emp_gender"), F.lit(NA)),
    }
    latest = offline_rows.where(F.col("emp_id").isNotNull()).groupBy(
        F.col("emp_id").alias("employee_src_id"), F.col(load_time).alias("load_ts")
    ).agg(F.max(F.struct(*_latest_order(), *[v.alias(k) for k, v in attrs.items()])).alias("_v"))
    return latest.select("employee_src_id", "load_ts", *[F.col(f"_v.{a}").alias(a) for a in ATTRIBUTES])


def merge_history(history: DataFrame, batches: DataFrame) -> DataFrame:
    """The history after merging ``batches`` (see ``employee_batches``) in load-time order.

    Returns every version: untouched old rows, old active rows possibly closed,
    and the versions the batches opened.  New employees get durable keys after
    the highest key in use, in ascending order of their source id.
    """
    active = history.where(F.col("is_active") & (F.col("employee_id") != -1))
    seed = active.select(
        "employee_src_id", F.lit(None).cast("timestamp_ntz").alias("load_ts"), *ATTRIBUTES,
        F.lit(True).alias("_is_seed"),
    )
    seq = seed.unionByName(batches.withColumn("_is_seed", F.lit(False)))
    by_time = Window.partitionBy("employee_src_id").orderBy(F.col("_is_seed").desc(), "load_ts")
    prev = [F.lag(a).over(by_time) for a in ATTRIBUTES]
    first = F.lag("_is_seed").over(by_time).isNull()
    changed = seq.withColumn(
        "_open", ~F.col("_is_seed") & (first | null_safe_differs([F.col(a) for a in ATTRIBUTES], prev))
    ).where(F.col("_open"))
    opens = changed.select("employee_src_id", "load_ts", *ATTRIBUTES)
    nxt = Window.partitionBy("employee_src_id").orderBy("load_ts")
    versions = opens.select(
        "employee_src_id", *ATTRIBUTES,
        F.col("load_ts").alias("start_dt"),
        F.coalesce(F.lead("load_ts").over(nxt), F.lit(OPEN_END).cast("timestamp_ntz")).alias("end_dt"),
        F.lead("load_ts").over(nxt).isNull().alias("is_active"),
    )
    first_open = opens.groupBy("employee_src_id").agg(F.min("load_ts").alias("_closed_at"))

    # Durable keys: existing employees keep theirs, new ones are numbered after them.
    known = history.where(F.col("employee_id") != -1).groupBy("employee_src_id").agg(F.max("employee_id").alias("employee_id"))
    newcomers = first_open.join(known, "employee_src_id", "left_anti").select("employee_src_id")
    new_keys = assign_keys(newcomers, "employee_id", max_key(history, "employee_id"), ["employee_src_id"], ordered=True)
    keys = known.unionByName(new_keys)

    closed = history.join(first_open, "employee_src_id", "left").select(
        *[c for c in history.columns if c not in ("end_dt", "is_active")],
        F.when(F.col("is_active") & F.col("_closed_at").isNotNull(), F.col("_closed_at")).otherwise(F.col("end_dt")).alias("end_dt"),
        (F.col("is_active") & F.col("_closed_at").isNull()).alias("is_active"),
    )
    opened = versions.join(keys, "employee_src_id").select(
        "employee_id", *ATTRIBUTES, "start_dt", "end_dt", "is_active", "employee_src_id",
        F.lit(OFFLINE.source_system).alias("source_system"),
        F.lit(OFFLINE.source_entity).alias("source_entity"),
        F.to_date("start_dt").alias("insert_dt"),
        F.to_date("start_dt").alias("update_dt"),
    )
    return closed.select(*history.columns).unionByName(opened)

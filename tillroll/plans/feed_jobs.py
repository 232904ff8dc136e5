"""Jobs on the staging layer, the load marks, employee history and raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keys import assign_keys, max_key, seed_unknown_member, unknown_member
from tillroll.operators.lines import distinct_lines
from tillroll.operators.marks import (
    advance_load_marks as advance_marks, current_load_marks as resolve_marks, past_mark, pending_layout,
    sales_mark_value,
)
from tillroll.operators.scd import HISTORY_DDL, employee_batches, merge_history
from tillroll.plans import corrected_fact, views
from tillroll.plans.storage import BATCH
from tillroll.plans.warehouse import LoadRun, load_warehouse, open_warehouse
from tillroll.plans.warehouse_jobs import FULL_LOAD_TS
from tillroll.schemas import DEFAULT_DATE, MANUAL, OFFLINE, ONLINE, OPEN_END, Feed
from tillroll.session import work_folder
from tillroll.sources import raw_lines
from tillroll.sources.tables import read_feed_rows, read_table

STAGING_TABLE = {ONLINE: "src_sales_online", OFFLINE: "src_sales_offline"}


def _stage(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    wh = open_warehouse(spark, work_folder(spark, "staging"))
    run = LoadRun(wh, 1, FULL_LOAD_TS, None)
    run.stage(feed, read_feed_rows(spark, tables_dir, feed))
    return wh.current(STAGING_TABLE[feed]).select(*feed.columns, "refresh_dt")


def stage_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online staging after staging every delivered file: one row per distinct line, earliest arrival."""
    return _stage(spark, tables_dir, ONLINE)


def stage_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-store staging after staging every delivered file, increments included."""
    return _stage(spark, tables_dir, OFFLINE)


def corrected_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after staging every delivered file, each corrected line in place of its earlier versions."""
    wh = open_warehouse(spark, work_folder(spark, "corrected"))
    run = LoadRun(wh, 1, FULL_LOAD_TS, None)
    for feed in (ONLINE, OFFLINE):
        run.stage(feed, read_feed_rows(spark, tables_dir, feed))
    corrected_fact.publish(wh, 1)
    return corrected_fact.corrected_sales(wh)


def stage_bulk(spark: SparkSession, tables_dir: str, load_ts: str = "2024-01-01 00:00:00") -> DataFrame:
    """Bootstrap copy of the whole online feed, repeats kept, stamped with ``load_ts``."""
    wh = open_warehouse(spark, work_folder(spark, "staging"))
    rows = read_feed_rows(spark, tables_dir, ONLINE).withColumn("refresh_dt", F.lit(load_ts).cast("timestamp_ntz"))
    wh.write("src_sales_online", rows, 1, {"sale_month": F.substring("sales_date", 1, 7)})
    return wh.current("src_sales_online").select(*ONLINE.columns, "refresh_dt")


def _lines(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return distinct_lines(read_feed_rows(spark, tables_dir, feed), feed)


def pending_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of both feeds past their feed's sales mark in the delivered mark log, 40-column layout."""
    log = read_table(spark, tables_dir, "load_marks")
    parts = []
    for feed in (ONLINE, OFFLINE):
        mark = sales_mark_value(log, feed, procedure=None, default=None)
        parts.append(pending_layout(past_mark(_lines(spark, tables_dir, feed), mark), feed))
    return parts[0].unionByName(parts[1])


def current_load_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_marks(read_table(spark, tables_dir, "load_marks"))


def advance_load_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the lines past the current sales marks and append the moved marks to the log."""
    log = read_table(spark, tables_dir, "load_marks")
    consumed = {}
    for feed in (ONLINE, OFFLINE):
        mark = sales_mark_value(log, feed)
        consumed[feed] = past_mark(_lines(spark, tables_dir, feed), mark)
    new_marks = advance_marks(log, consumed)
    wh = open_warehouse(spark, work_folder(spark, "marks"))
    wh.write("mta_incremental_load", log, 0)
    wh.write("mta_incremental_load", new_marks, 1)
    return resolve_marks(wh.current("mta_incremental_load"))


def _employee_member(spark: SparkSession) -> DataFrame:
    return unknown_member(spark, HISTORY_DDL, ("employee_id",), {
        "employee_src_id": "-1", "source_system": MANUAL, "source_entity": MANUAL,
        "start_dt": F.lit(DEFAULT_DATE).cast("timestamp_ntz"), "end_dt": F.lit(OPEN_END).cast("timestamp_ntz"),
        "is_active": True, "insert_dt": F.lit(DEFAULT_DATE), "update_dt": F.lit(DEFAULT_DATE),
    })


def seed_unknown_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered employee history with its unknown member added if it is missing."""
    history = read_table(spark, tables_dir, "employee_versions")
    return seed_unknown_member(history, _employee_member(spark), "employee_id")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durable keys for employees: existing ones kept, new ones numbered after the highest in emp_id order."""
    history = read_table(spark, tables_dir, "employee_versions")
    offline = read_feed_rows(spark, tables_dir, OFFLINE)
    known = history.groupBy("employee_src_id").agg(F.max("employee_id").alias("employee_id"))
    new = offline.where(F.col("emp_id").isNotNull()).select(F.col("emp_id").alias("employee_src_id")).distinct().join(
        known, "employee_src_id", "left_anti")
    keyed = assign_keys(new, "employee_id", max_key(history, "employee_id"), ["employee_src_id"], ordered=True)
    return known.withColumn("is_new", F.lit(False)).unionByName(keyed.withColumn("is_new", F.lit(True)))


def merged_employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered employee history merged with every in-store arrival, in arrival order."""
    history = read_table(spark, tables_dir, "employee_versions")
    offline = read_feed_rows(spark, tables_dir, OFFLINE)
    return merge_history(history, employee_batches(offline, "arrived_at"))


def load_employees_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 employee history after merging every arrival; the new snapshot is written, then returned."""
    wh = open_warehouse(spark, work_folder(spark, "employees"))
    wh.write("ce_employees_scd", merged_employee_history(spark, tables_dir), 1)
    history = wh.current("ce_employees_scd").where(F.col("employee_id") != -1)
    return history.select("employee_src_id", "first_name", "last_name", "email", "phone_number", "gender",
                          "start_dt", "end_dt", "is_active", "employee_id")


def dim_employees_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee dimension mirroring the merged history, one surrogate key per employee."""
    history = merged_employee_history(spark, tables_dir).where(F.col("employee_id") != -1)
    people = history.select("employee_id").distinct()
    keys = assign_keys(people, "employee_surr_id", 0, ["employee_id"], ordered=True)
    dim = history.join(keys, "employee_id")
    wh = open_warehouse(spark, work_folder(spark, "employees"))
    rows = dim.select(
        "employee_surr_id", "first_name", "last_name", "email", "phone_number", "gender", "start_dt", "end_dt",
        "is_active", F.col("employee_id").cast("string").alias("employee_src_id"),
        F.lit("BL_3NF").alias("source_system"), F.lit("CE_EMPLOYEES_SCD").alias("source_entity"),
        F.col("start_dt").alias("insert_dt"), F.col("start_dt").alias("update_dt"))
    wh.write("dim_employees_scd", rows, 1)
    stored = wh.current("dim_employees_scd").join(
        history.select(F.col("employee_id").cast("string").alias("employee_src_id"),
                       F.col("employee_src_id").alias("emp_id")).distinct(), "employee_src_id")
    return stored.select(F.col("emp_id").alias("employee_src_id"), "start_dt", "employee_surr_id", "first_name",
                         "last_name", "email", "phone_number", "gender", "end_dt", "is_active")


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of employees with more than one, for review after a load."""
    history = merged_employee_history(spark, tables_dir).where(F.col("employee_id") != -1)
    counts = history.groupBy("employee_src_id").agg(F.count(F.lit(1)).alias("n_versions")).where(F.col("n_versions") > 1)
    out = history.join(counts, "employee_src_id")
    return out.select("employee_src_id", "start_dt", "end_dt", "is_active", "first_name", "last_name", "email",
                      "phone_number", "gender", "n_versions").orderBy("employee_src_id", "is_active", "start_dt")


# -- raw CSV lines ------------------------------------------------------------------

def _read_feed(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    lines = read_table(spark, tables_dir, "feed_lines")
    misfits = raw_lines.quarantine(lines).where("reason = 'field_count'")
    misfits.write.parquet(f"{work_folder(spark, f'read-{feed.name}')}/quarantine")
    return raw_lines.read_feed_lines(lines, feed)


def read_online_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of online files as text columns; lines with a wrong number of fields go to quarantine."""
    return _read_feed(spark, tables_dir, ONLINE)


def read_offline_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of in-store files as text columns; lines with a wrong number of fields go to quarantine."""
    return _read_feed(spark, tables_dir, OFFLINE)


def feed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every delivered line; stage accepted ones, quarantine rejected ones and log both counts of every file."""
    lines = read_table(spark, tables_dir, "feed_lines")
    root = work_folder(spark, "validation")
    raw_lines.quarantine(lines).write.parquet(f"{root}/quarantine")
    verdicts = raw_lines.validate_lines(lines)
    verdicts.groupBy("file_name").agg(
        F.count_if(F.col("status") == "ok").alias("n_accepted"), F.count_if(F.col("status") == "rejected").alias("n_rejected")
    ).write.parquet(f"{root}/file_counts")
    wh = open_warehouse(spark, root)
    run = LoadRun(wh, 1, FULL_LOAD_TS, None)
    for feed in (ONLINE, OFFLINE):
        accepted = raw_lines.accepted_rows(lines, feed).withColumn("arrived_at", F.lit(FULL_LOAD_TS).cast("timestamp_ntz"))
        run.stage(feed, accepted)
    return verdicts


def csv_increment_load(spark: SparkSession, tables_dir: str, load_ts: str = "2025-03-01 00:00:00") -> DataFrame:
    """Load all feed rows, then the accepted raw CSV lines as an increment; return the fact rows it added."""
    wh = open_warehouse(spark, work_folder(spark, "increment"))
    online = read_feed_rows(spark, tables_dir, ONLINE)
    offline = read_feed_rows(spark, tables_dir, OFFLINE)
    first = load_warehouse(wh, online, offline, "2025-02-28 00:00:00")
    lines = read_table(spark, tables_dir, "feed_lines")
    raw_lines.quarantine(lines).write.mode("overwrite").parquet(f"{wh.root}/quarantine")
    stamp = F.lit(load_ts).cast("timestamp_ntz")
    late = {feed: raw_lines.accepted_rows(lines, feed).withColumn("arrived_at", stamp) for feed in (ONLINE, OFFLINE)}
    second = load_warehouse(wh, late[ONLINE], late[OFFLINE], load_ts)
    assert second.batch == first.batch + 1
    return views.fact_lines(wh, wh.read_all("fct_sales_dd").where(F.col(BATCH) == second.batch))

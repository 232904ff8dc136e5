"""Jobs that load the delivered feeds into a warehouse and report on its tables.

A warehouse is loaded under a new folder in the session's shared checkpoint
folder.  Within one session, the same load of the same input folder is reused
by later jobs (as a team would load once and query the tables many times);
jobs that rehearse reruns and restarts always load fresh warehouses of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality, star_cube
from tillroll.operators.lines import distinct_lines
from tillroll.plans import load_timings, post_load_checks, views
from tillroll.plans.storage import BATCH, Warehouse
from tillroll.plans.tables import LOADED_TABLES, TABLES
from tillroll.plans.warehouse import STEPS, LoadInterrupted, load_warehouse, next_batch, open_warehouse
from tillroll.plans.withdrawal import withdraw_file
from tillroll.schemas import OFFLINE, ONLINE, SALES_PROCEDURE, SALES_TARGET
from tillroll.session import ensure_checkpoint_dir, work_folder
from tillroll.sources.tables import read_feed_rows, read_table

FULL_LOAD_TS = "2025-03-01 00:00:00"
DEFAULT_CUTOFF = "2024-07-01 00:00:00"

_loaded: dict[tuple, str] = {}


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed_rows(spark, tables_dir, ONLINE), read_feed_rows(spark, tables_dir, OFFLINE)


def _input_state(*feeds: DataFrame) -> tuple:
    """Names, sizes and times of the feeds' files, so that changed input is loaded again."""
    files = [f.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect() for f in feeds]
    return tuple(sorted(str(file) for found in files for file in found))


def _reuse(spark: SparkSession, key: tuple) -> Warehouse | None:
    root = _loaded.get((id(spark), *key))
    if root is None:
        return None
    wh = open_warehouse(spark, root)
    return wh if wh.exists("mta_incremental_load") else None


def full_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse after loading every delivered row in one batch."""
    on, off = _feeds(spark, tables_dir)
    key = ("full", _input_state(on, off))
    wh = _reuse(spark, key)
    if wh is None:
        wh = open_warehouse(spark, work_folder(spark, "warehouse"))
        load_warehouse(wh, on, off, FULL_LOAD_TS)
        _loaded[(id(spark), *key)] = wh.root
    return wh


def split_warehouse(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> Warehouse:
    """The warehouse after two loads: rows that arrived before ``cutoff`` (batch 1), then all rows (batch 2)."""
    on, off = _feeds(spark, tables_dir)
    key = ("split", _input_state(on, off), cutoff)
    wh = _reuse(spark, key)
    if wh is None:
        wh = open_warehouse(spark, work_folder(spark, "warehouse"))
        before = F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz")
        load_warehouse(wh, on.where(before), off.where(before), cutoff)
        load_warehouse(wh, on, off, FULL_LOAD_TS)
        _loaded[(id(spark), *key)] = wh.root
    return wh


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.current(t) for t in LOADED_TABLES}


# -- normalised entities ------------------------------------------------------

def load_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.provinces(full_warehouse(spark, tables_dir))


def load_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.towns(full_warehouse(spark, tables_dir))


def load_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.districts(full_warehouse(spark, tables_dir))


def load_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.addresses(full_warehouse(spark, tables_dir))


def load_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.categories(full_warehouse(spark, tables_dir))


def load_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.subcategories(full_warehouse(spark, tables_dir))


def load_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.brands(full_warehouse(spark, tables_dir))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.products(full_warehouse(spark, tables_dir))


def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.customers(full_warehouse(spark, tables_dir))


def load_payment_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.payment_methods(full_warehouse(spark, tables_dir))


def load_delivery_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.delivery_methods(full_warehouse(spark, tables_dir))


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.deliveries(full_warehouse(spark, tables_dir))


def load_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.stores(full_warehouse(spark, tables_dir))


def conform_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_warehouse(spark, tables_dir).current("t_map_provinces").where(F.col("province_src_id").isNotNull()).select(
        "source_entity", "province_src_id", "province_src_name", "province_name", "province_id")


def conform_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_warehouse(spark, tables_dir).current("t_map_towns").where(F.col("town_src_id").isNotNull()).select(
        "source_entity", "town_src_id", "province_src_name", "town_src_name", "town_name", "town_id")


def conform_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_warehouse(spark, tables_dir).current("t_map_districts").where(F.col("district_src_id").isNotNull()).select(
        "source_entity", "district_src_id", "province_src_name", "town_src_name", "district_src_name",
        "district_name", "district_id")


def provinces_inserted(spark: SparkSession, tables_dir: str, cutoff: str = "2022-06-01 00:00:00") -> DataFrame:
    """Provinces the second load (all rows) inserted after a first load of rows before ``cutoff``."""
    wh = split_warehouse(spark, tables_dir, cutoff)
    added = wh.read_all("ce_provinces").where((F.col(BATCH) == 2) & (F.col("province_id") != -1))
    return added.select("province_name", "source_system", "source_entity")


def payments_already_loaded(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Payment methods of rows arriving at or after ``cutoff`` that the first load had already inserted."""
    wh = split_warehouse(spark, tables_dir, cutoff)
    loaded = views.payment_methods(wh, upto=1)
    on, off = _feeds(spark, tables_dir)
    late = F.col("arrived_at") >= F.lit(cutoff).cast("timestamp_ntz")
    batch = None
    for feed, rows in ((ONLINE, on), (OFFLINE, off)):
        pairs = rows.where(late & F.col("payment_method").isNotNull()).select(
            F.lit(feed.source_entity).alias("source_entity"), F.lit(feed.source_system).alias("source_system"),
            F.col("payment_method").alias("payment_method_src_id")).distinct()
        batch = pairs if batch is None else batch.unionByName(pairs)
    skipped = batch.join(loaded.select("source_entity", "payment_method_src_id"),
                         ["source_entity", "payment_method_src_id"], "left_semi")
    return skipped.select("payment_method_src_id", F.upper("payment_method_src_id").alias("payment_method_name"),
                          "source_system", "source_entity")


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised sales of a load that starts from the delivered mark log (only lines past the marks)."""
    on, off = _feeds(spark, tables_dir)
    key = ("marks", _input_state(on, off))
    wh = _reuse(spark, key)
    if wh is None:
        wh = open_warehouse(spark, work_folder(spark, "warehouse"))
        log = read_table(spark, tables_dir, "load_marks")
        # The delivered log counts as batch 0, so the first load reads it as its marks.
        sales_marks = log.where(F.col("target_table_name") == SALES_TARGET).withColumn(
            "procedure_name", F.lit(SALES_PROCEDURE))
        wh.write("mta_incremental_load", sales_marks, 0)
        load_warehouse(wh, on, off, FULL_LOAD_TS)
        _loaded[(id(spark), *key)] = wh.root
    sales = wh.read_all("ce_sales").where(F.col(BATCH) == 1)
    t = views.sales_natural(wh, sales)
    return t.select("source_entity", "sale_src_id", "order_id", "event_dt", "customer_src_id", "product_src_id",
                    "payment_src_id", "store_src_id", "delivery_src_id", "employee_src_id", "delivery_fee",
                    "retail_price", "quantity", "sale_price")


# -- star -------------------------------------------------------------------------

def _with_feed(df: DataFrame) -> DataFrame:
    return df.withColumn("feed", views.feed_of_entity())


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_warehouse(spark, tables_dir)
    dim = wh.current("dim_customers").where(F.col("customer_surr_id") != -1)
    ce = wh.current("ce_customers").select(F.col("customer_id").cast("string").alias("customer_src_id"),
                                           F.col("customer_src_id").alias("client_id"), "source_entity")
    out = dim.drop("source_entity").join(ce, "customer_src_id")
    return _with_feed(out).select("feed", "client_id", "customer_surr_id", "first_name", "last_name", "email",
                                  "phone_number", "gender", "birthdate_dt", "source_system",
                                  F.lit("CE_CUSTOMERS").alias("source_entity"))


def dim_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_warehouse(spark, tables_dir)
    dim = wh.current("dim_payments").where(F.col("payment_surr_id") != -1)
    ce = wh.current("ce_payment_methods").select(F.col("payment_method_id").cast("string").alias("payment_src_id"),
                                                 F.col("payment_method_src_id").alias("payment_method"), "source_entity")
    out = dim.drop("source_entity").join(ce, "payment_src_id")
    return _with_feed(out).select("feed", "payment_method", "payment_surr_id", "payment_name", "source_system",
                                  F.lit("CE_PAYMENT_METHODS").alias("source_entity"))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_warehouse(spark, tables_dir)
    dim = wh.current("dim_products").where(F.col("product_surr_id") != -1)
    ce = wh.current("ce_products").select(F.col("product_id").cast("string").alias("product_src_id"),
                                          F.col("product_src_id").alias("item_id"), "source_entity")
    out = dim.drop("source_entity").join(ce, "product_src_id")
    return _with_feed(out).select("feed", "item_id", "product_surr_id", "product_name", "brand_name",
                                  "product_subcategory_name", "product_category_name", "source_system",
                                  F.lit("CE_PRODUCTS").alias("source_entity"))


def dim_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_warehouse(spark, tables_dir)
    dim = wh.current("dim_stores").where(F.col("store_surr_id") != -1)
    ce = wh.current("ce_stores").select(F.col("store_id").cast("string").alias("store_key"),
                                        F.col("store_src_id").alias("natural_id"), "source_entity")
    out = dim.drop("source_entity").join(ce, dim["store_src_id"] == ce["store_key"])
    return _with_feed(out).select("feed", F.col("natural_id").alias("store_src_id"), "store_surr_id", "store_name",
                                  "email", "website", "address", "district_name", "town_name", "province_name",
                                  "source_system", F.lit("CE_STORES").alias("source_entity"))


def dim_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_warehouse(spark, tables_dir)
    dim = wh.current("dim_deliveries").where(F.col("delivery_surr_id") != -1)
    ce = wh.current("ce_deliveries").select(F.col("delivery_id").cast("string").alias("delivery_key"),
                                            F.col("delivery_src_id").alias("order_id"))
    out = dim.join(ce, dim["delivery_src_id"] == ce["delivery_key"])
    return out.select("order_id", "delivery_surr_id", "delivery_method_name", "address", "district_name",
                      "town_name", "province_name", "source_system", F.lit("CE_DELIVERIES").alias("source_entity"))


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_warehouse(spark, tables_dir).current("dim_time_day")


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_warehouse(spark, tables_dir)
    t = views.fact_natural(wh, wh.current("fct_sales_dd"))
    return t.select(
        "channel", "line_id", "order_id", "event_dt", F.date_format("event_dt", "yyyy_MM").alias("month"),
        F.col("nat_customer_id").alias("customer"), F.col("nat_product_id").alias("product"),
        F.col("nat_payment_method_id").alias("payment"), F.col("nat_store_id").alias("store"),
        F.col("nat_delivery_id").alias("delivery"), F.col("nat_employee_id").alias("employee"),
        "quantity", "sale_price", F.col("fct_total_price").alias("total_price"), F.col("fct_discount").alias("discount"))


# -- loads ------------------------------------------------------------------------

def warehouse_initial_load(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fact rows of the first load, which reads the rows that arrived before ``cutoff``."""
    wh = split_warehouse(spark, tables_dir, cutoff)
    return views.fact_lines(wh, wh.read_all("fct_sales_dd").where(F.col(BATCH) == 1))


def warehouse_incremental_load(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fact rows the second (incremental) load added."""
    wh = split_warehouse(spark, tables_dir, cutoff)
    return views.fact_lines(wh, wh.read_all("fct_sales_dd").where(F.col(BATCH) == 2))


def monthly_fact_publish(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows and revenue per stored month partition after an initial and an incremental load."""
    wh = split_warehouse(spark, tables_dir, cutoff)
    fact = wh.read_all("fct_sales_dd").where("month is not null")  # sales without a date belong to no month
    return fact.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("fct_total_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = full_warehouse(spark, tables_dir)
    log = wh.read_all("mta_logs").where(F.col(BATCH) == 1)
    steps = [t.upper() + "_LOAD" for t in LOADED_TABLES]
    return log.where(F.col("procedure_name").isin(steps)).select("procedure_name", "n_records", "log_message")


def warehouse_load_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and rows of each step of one whole load, which also join the log of all runs in the session's shared folder."""
    wh = full_warehouse(spark, tables_dir)
    timings = load_timings.step_timings(wh, 1)
    load_timings.remember(timings, f"{ensure_checkpoint_dir(spark).rstrip('/')}/load-timings")
    return timings.select("procedure_name", "input_lines", "n_records", "minutes")


def withdraw_delivered_file(spark: SparkSession, tables_dir: str, file_name: str = "offline_sales_2024_06.csv") -> DataFrame:
    """Rows per table after loading everything, and after one file has been taken back out."""
    wh = open_warehouse(spark, work_folder(spark, "withdrawal"))
    loaded = load_warehouse(wh, *_feeds(spark, tables_dir), FULL_LOAD_TS).batch
    withdraw_file(wh, file_name, FULL_LOAD_TS)
    return row_counts(wh, loaded, "rows_before").join(row_counts(wh, next_batch(wh) - 1, "rows_after"), "table_name")


def row_counts(wh: Warehouse, batch: int, name: str) -> DataFrame:
    """Rows per staging, normalised and star table after ``batch``, without unknown members and closed employee versions."""
    counts = quality.loaded_rows({t: wh.as_of(t, batch) for t in quality.MISSING_TABLES})
    for table in ("src_sales_online", "src_sales_offline"):
        counts = counts.unionByName(wh.as_of(table, batch).agg(F.count("*").alias("n_loaded")).select(F.lit(table).alias("table_name"), "n_loaded"))
    return counts.withColumnRenamed("n_loaded", name)


def star_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by channel, store, month and payment method with all subtotals, stored beside the star and read from there."""
    wh = full_warehouse(spark, tables_dir)
    cube = star_cube.sales_cube(*(wh.current(t) for t in ("fct_sales_dd", "dim_stores", "dim_payments")))
    wh.write("star_sales_cube", cube, 1)
    return wh.current("star_sales_cube")


def _table_rows(wh: Warehouse, table: str, upto: int) -> DataFrame:
    return wh.as_of(table, upto)


def warehouse_rerun_no_new_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything, load the same input again, and count rows added or changed per table."""
    wh = open_warehouse(spark, work_folder(spark, "rerun"))
    on, off = _feeds(spark, tables_dir)
    first = load_warehouse(wh, on, off, FULL_LOAD_TS).batch
    second = load_warehouse(wh, on, off, FULL_LOAD_TS.replace("01 00", "02 00")).batch
    parts = []
    for table in LOADED_TABLES:
        before = _table_rows(wh, table, first)
        after = _table_rows(wh, table, second)
        n_before = before.agg(F.count(F.lit(1)).alias("n_before"))
        n_after = after.agg(F.count(F.lit(1)).alias("n_after"))
        changed = before.exceptAll(after).agg(F.count(F.lit(1)).alias("rows_changed"))
        # Three one-row counts side by side (equi-join on a constant key).
        row = n_before.withColumn("_k", F.lit(1)).join(n_after.withColumn("_k", F.lit(1)), "_k").join(
            changed.withColumn("_k", F.lit(1)), "_k")
        parts.append(row.select(F.lit(table).alias("table_name"),
                                (F.col("n_after") - F.col("n_before")).alias("rows_added"), "rows_changed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _comparable(wh: Warehouse, table: str) -> DataFrame:
    """Table rows without surrogate keys and audit times, references as natural ids."""
    spec_cols = wh.spark.createDataFrame([], TABLES[table].ddl).columns
    drop = {"insert_dt", "update_dt"}
    df = wh.current(table)
    if table == "fct_sales_dd":
        return views.fact_lines(wh, df)
    if table == "ce_sales":
        return views.sales_natural(wh, df).drop("sale_id", "customer_id", "product_id", "payment_method_id",
                                                "store_id", "delivery_id", "employee_id", *drop)
    keep = [c for c in spec_cols if c not in drop and not (c.endswith("_id") and not c.endswith("src_id"))]
    if table.startswith("dim_") and table not in ("dim_time_day",):
        keep = [c for c in keep if c != table_src(table)]
    return df.select(*keep)


def table_src(table: str) -> str:
    return quality.SRC_IDS.get(table, "")


def _as_text_rows(wh: Warehouse, side: int) -> DataFrame:
    """Every comparable row of every loaded table as (table_name, row as JSON text, side)."""
    parts = [
        _comparable(wh, t).select(F.lit(t).alias("table_name"), F.to_json(F.struct("*")).alias("row"),
                                  F.lit(side).alias("side"))
        for t in LOADED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tables_differing(clean_rows: DataFrame, wh: Warehouse) -> set[str]:
    """Tables whose rows (as a multiset) differ between ``clean_rows`` and warehouse ``wh``; one Spark job."""
    both = clean_rows.unionByName(_as_text_rows(wh, -1))
    unequal = both.groupBy("table_name", "row").agg(F.sum("side").alias("n")).where(F.col("n") != 0)
    return {r.table_name for r in unequal.select("table_name").distinct().collect()}


def warehouse_retry_after_failure(spark: SparkSession, tables_dir: str, steps: Sequence[str] = STEPS) -> DataFrame:
    """Stop a load after each of ``steps``, run it again, and compare every table with a clean load.

    Each step costs one interrupted and one whole load, so this is a rehearsal for small inputs.  Rows are compared as
    exact JSON text, without surrogate keys and audit times and with references as source ids.
    """
    on, off = _feeds(spark, tables_dir)
    clean_rows = _as_text_rows(full_warehouse(spark, tables_dir), 1).checkpoint()
    rows = []
    for step in steps:
        wh = open_warehouse(spark, work_folder(spark, "retry"))
        try:
            load_warehouse(wh, on, off, FULL_LOAD_TS, stop_after=step)
        except LoadInterrupted:
            pass
        load_warehouse(wh, on, off, FULL_LOAD_TS)
        differing = tables_differing(clean_rows, wh)
        rows.extend((step, t, t not in differing) for t in LOADED_TABLES)
    return spark.createDataFrame(rows, "stopped_after string, table_name string, same_as_clean boolean")


# -- checks -----------------------------------------------------------------------

def check_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that staging gives each table minus rows loaded; the result is stored beside the tables."""
    return post_load_checks.missing_rows(full_warehouse(spark, tables_dir)).select("table_name", "n_rows")


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys that a table holds more than once; the result is stored beside the tables."""
    return post_load_checks.duplicate_keys(full_warehouse(spark, tables_dir))


def quality_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail of both suites, from their stored results."""
    return post_load_checks.suite_status(full_warehouse(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(full_warehouse(spark, tables_dir)))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    on, off = _feeds(spark, tables_dir)
    return quality.check_constraints({ONLINE: distinct_lines(on, ONLINE), OFFLINE: distinct_lines(off, OFFLINE)})


def sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines and revenue against fact rows and revenue, per feed and sale month."""
    wh = full_warehouse(spark, tables_dir)
    from tillroll.functions.text import money

    staged = None
    for feed, table in ((ONLINE, "src_sales_online"), (OFFLINE, "src_sales_offline")):
        s = wh.current(table).where(F.col("sales_date").isNotNull()).select(
            F.lit(feed.name).alias("feed"), F.date_format(F.col("sales_date").cast("date"), "yyyy-MM").alias("month"),
            (money("sale_price") * F.col("quantity").cast("int")).alias("v"))
        staged = s if staged is None else staged.unionByName(s)
    staged = staged.groupBy("feed", "month").agg(F.count(F.lit(1)).alias("staged_lines"),
                                                 F.sum("v").cast("decimal(20,2)").alias("staged_revenue"))
    fact = views.fact_lines(wh, wh.current("fct_sales_dd")).where(F.col("event_dt").isNotNull()).groupBy(
        F.col("channel").alias("feed"), F.date_format("event_dt", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("total_price").cast("decimal(20,2)").alias("fact_revenue"))
    out = staged.join(fact, ["feed", "month"], "left")
    return out.select(
        "feed", "month", "staged_lines", F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"), "staged_revenue",
        "fact_revenue",
        (F.col("staged_lines") - F.coalesce("fact_lines", F.lit(0))).alias("difference_lines"),
        (F.coalesce("staged_revenue", F.lit(0)) - F.coalesce("fact_revenue", F.lit(0))).cast("decimal(20,2)").alias(
            "difference_revenue"))


def star_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star tables as CSV folders and report rows written per table (read back from the files)."""
    from tillroll.sources.csv_export import STAR_TABLES, export_star_csv

    wh = full_warehouse(spark, tables_dir)
    out_dir = work_folder(spark, "star-csv")
    export_star_csv({t: wh.current(t) for t in STAR_TABLES}, out_dir)
    parts = []
    for t in STAR_TABLES:
        back = spark.read.option("header", True).csv(f"{out_dir}/{t}")
        parts.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

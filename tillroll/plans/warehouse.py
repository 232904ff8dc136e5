"""The warehouse load: staging, crosswalks, normalised layer, star schema, marks.

``load_warehouse`` runs one batch.  Each step reads what earlier batches left
and writes what this batch adds, so:

* a rerun with no new input stages nothing, inserts nothing and moves no mark;
* a run stopped after any step and started again reuses the unfinished batch
  number and overwrites exactly the partitions the stopped run wrote;
* marks move last, so until a run completes the next one consumes the same lines.

Normalised steps consume only the staged lines past the sales marks, star steps
only the normalised rows this batch inserted, and the fact only this batch's
sales, so the work of a refresh grows with the increment, not with history.
Lookups against small entities are ordinary joins that adaptive execution turns
into broadcasts once it has measured them; large ones (customers, deliveries)
stay shuffle joins, with skewed partitions split by AQE.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_columns
from tillroll.operators import entities as ent
from tillroll.operators.conform import DISTRICT, PROVINCE, TOWN, conform_places
from tillroll.operators.keys import assign_keys, key_from_runs, key_runs, max_key, number_in_place, unknown_member
from tillroll.operators.lines import lines_to_stage, repeat_marks, row_key, split_by_marks
from tillroll.operators.marks import current_load_marks, past_mark, sales_mark_value, TRIPLE
from tillroll.operators.sales import discount, total_price, type_lines
from tillroll.operators.scd import ATTRIBUTES, employee_batches, merge_history
from tillroll.plans.storage import BATCH, Warehouse
from tillroll.plans.tables import LOADED_TABLES, TABLES
from tillroll.schemas import (
    DEFAULT_DATE, GEO_SYSTEM, MANUAL, NA, NORMALISED_SYSTEM, NOTHING_CONSUMED, OFFLINE, ONLINE,
    OPEN_END, SALES_PROCEDURE, SALES_TARGET, Feed,
)

STAGING = {ONLINE: "src_sales_online", OFFLINE: "src_sales_offline"}
FILES = {ONLINE: "src_files_online", OFFLINE: "src_files_offline"}
MARK_STEP = "mta_incremental_load"
#: Staging partition of lines whose sale date is missing or not a date; never NULL, which would equal nothing.
UNDATED = "undated"
STEPS = (*LOADED_TABLES, MARK_STEP)

STAR_WAVE = ("dim_deliveries",)

# Steps in load order, grouped into waves of steps that run concurrently.
WAVES = (
    ("src_sales_online", "src_sales_offline"),
    ("t_map_provinces", "t_map_towns", "t_map_districts", "ce_product_categories", "ce_brands", "ce_customers",
     "ce_payment_methods", "ce_delivery_methods", "ce_employees_scd"),
    ("ce_provinces",),
    ("ce_towns",),
    ("ce_districts",),
    ("ce_addresses", "ce_product_subcategories"),
    ("ce_products", "ce_deliveries", "ce_stores"),
    ("ce_sales",),
    ("dim_deliveries", "dim_products", "dim_customers", "dim_employees_scd", "dim_payments", "dim_stores",
     "dim_time_day"),
    ("fct_sales_dd",),
    (MARK_STEP,),
)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class LoadInterrupted(RuntimeError):
    """Raised when a load is told to stop after a step (used to rehearse restarts)."""


@dataclass
class LoadResult:
    batch: int
    load_ts: str
    rows: dict[str, int] = field(default_factory=dict)


def staging_month() -> Column:
    """The staging partition of a line."""
    dated = F.col("sales_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(dated, F.substring("sales_date", 1, 7)).otherwise(UNDATED)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, TABLES)


@contextmanager
def months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let each task keep the files of several months open, instead of sorting its lines by month before it writes them."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(setting, None) or 0):
        yield  # chosen by the session's owner, or set by another load that runs beside this one
        return
    spark.conf.set(setting, "100")
    try:
        yield
    finally:
        spark.conf.unset(setting)


def next_batch(wh: Warehouse) -> int:
    """One more than the last batch that completed (i.e. wrote its marks)."""
    done = wh.read_all(MARK_STEP).agg(F.max(BATCH)).first()[0]
    return int(done or 0) + 1


def _member(wh: Warehouse, table: str, key: str, parents: tuple[str, ...] = (), **extra) -> DataFrame:
    ddl = TABLES[table].ddl
    overrides = {"source_system": MANUAL, "source_entity": MANUAL, **extra}
    cols = wh.spark.createDataFrame([], ddl).columns
    src = [c for c in cols if c.endswith("_src_id")]
    for c in src:
        overrides.setdefault(c, "-1")
    for c in ("insert_dt", "update_dt"):
        if c in cols:
            overrides.setdefault(c, F.lit(DEFAULT_DATE))
    return unknown_member(wh.spark, ddl, (key, *parents), overrides)


def _with_member(rows: DataFrame, existing: DataFrame, member: DataFrame, key: str) -> DataFrame:
    """Rows to write, plus the -1 member when the table does not have it yet."""
    has = existing.select(key).where(F.col(key) == -1)
    return rows.unionByName(member.join(has, key, "left_anti"), allowMissingColumns=True)


def resolve(df: DataFrame, table: DataFrame, on: list[tuple[str, str]], key: str, as_name: str | None = None) -> DataFrame:
    """Left join ``table``'s ``key`` by natural columns; a miss resolves to -1."""
    right = table.select(*[F.col(r).alias(f"_r{i}") for i, (_, r) in enumerate(on)], F.col(key).alias("_k"))
    cond = [df[l] == right[f"_r{i}"] for i, (l, _) in enumerate(on)]
    out = df.join(right, cond, "left").select(df["*"], F.coalesce(right["_k"], F.lit(-1)).cast("bigint").alias(as_name or key))
    return out


class LoadRun:
    """State of one batch while its steps run."""

    def __init__(self, wh: Warehouse, batch: int, load_ts: str, stop_after: str | None):
        self.wh = wh
        self.b = batch
        self.load_ts = load_ts
        self.load_date = F.to_date(F.lit(load_ts))
        self.load_time = F.lit(load_ts).cast("timestamp_ntz")
        self.stop_after = stop_after
        self.rows: dict[str, int] = {}
        self.started: dict[str, datetime] = {}
        self.log: list[tuple[str, int, str, datetime, datetime]] = []
        self.failed_step: str | None = None

    # -- helpers ---------------------------------------------------------
    def state(self, table: str) -> DataFrame:
        return self.wh.state(table, self.b)

    def now(self, table: str) -> DataFrame:
        return self.wh.as_of(table, self.b)

    def added(self, table: str) -> DataFrame:
        """Rows this batch added to an insert-only table."""
        spec = TABLES[table]
        return self.wh.read_all(table).where(F.col(BATCH) == self.b).drop(BATCH, *spec.partitions)

    def lineage(self, system: str, entity: str, star: bool = False) -> list:
        stamp = self.load_time if star else self.load_date
        return [F.lit(system).alias("source_system"), F.lit(entity).alias("source_entity"),
                stamp.alias("insert_dt"), stamp.alias("update_dt")]

    def save(self, table: str, rows: DataFrame, partitions: dict | None = None, count=None, packed: bool = False) -> None:
        n = self.wh.write(table, rows, self.b, partitions, packed)
        n = count(n) if count else n
        self.record(table, n)
        if self.stop_after == table:
            raise LoadInterrupted(f"stopped after {table}")

    def record(self, step: str, rows: int, message: str = "SUCCESS") -> None:
        """Note for the log that ``step`` ends now."""
        now = utc_now()
        self.rows[step] = rows
        self.log.append((step, rows, message, self.started.get(step, now), now))

    def in_parallel(self, steps: dict[str, Callable[[], None]]) -> None:
        """Run independent steps concurrently (Spark schedules jobs from several threads).

        Every step is waited for; then the first failure, if any, is raised.  A load that is to stop after one of the
        steps runs them one by one, so that no later step has run when it stops.
        """
        def timed(name: str) -> None:
            self.started[name] = utc_now()
            steps[name]()

        if self.stop_after in steps:
            for name in steps:
                self.failed_step = name
                timed(name)
        with ThreadPoolExecutor(max_workers=min(8, max(1, len(steps)))) as pool:
            futures = {name: pool.submit(timed, name) for name in steps}
        failures = {name: f.exception() for name, f in futures.items() if f.exception() is not None}
        self.failed_step = next((n for n, e in failures.items() if not isinstance(e, LoadInterrupted)), None)
        errors = list(failures.values())
        interrupted = [e for e in errors if isinstance(e, LoadInterrupted)]
        if [e for e in errors if not isinstance(e, LoadInterrupted)]:
            raise next(e for e in errors if not isinstance(e, LoadInterrupted))
        if interrupted:
            raise interrupted[0]

    # -- staging ---------------------------------------------------------
    def stage(self, feed: Feed, rows: DataFrame) -> None:
        table = STAGING[feed]
        delivered = rows
        # A run that stopped after staging left lines of this batch; a retry with other files must not lose them.
        left_over = self.wh.read_all(table).where(F.col(BATCH) == self.b).select(*feed.columns, "refresh_dt").checkpoint()
        rows = rows.select(*feed.columns, "arrived_at")
        if not left_over.isEmpty():
            rows = rows.unionByName(left_over.withColumnRenamed("refresh_dt", "arrived_at"))
        # The months a batch touches are few (a file holds its month and some late
        # lines); only those staging partitions are read for the comparison.
        touched = [r[0] for r in rows.select(staging_month()).distinct().collect()]
        staged = self.wh.read_all(table).where((F.col(BATCH) < self.b) & F.col("sale_month").isin(touched))
        # Most lines come once.  They are written from where they are read; only the others are shuffled and compared.
        marks = repeat_marks(rows, staged, feed)
        self.note_files(feed, delivered, marks)
        once, others = split_by_marks(rows, marks, feed)
        new = lines_to_stage(others, split_by_marks(staged, marks, feed)[1], feed, staging_month())
        once = once.withColumnRenamed("arrived_at", "refresh_dt").withColumn("sale_month", staging_month())
        self.save(table, once.unionByName(new), {"sale_month": F.col("sale_month")}, packed=True)

    def note_files(self, feed: Feed, rows: DataFrame, marks: DataFrame) -> None:
        """Store which files delivered which lines, so that a file can be taken back later."""
        if "file_name" not in rows.columns:
            return
        columns = ["file_name", "k1", "k2", "arrived_at"]
        noted = self.wh.read_all(FILES[feed]).where(F.col(BATCH) == self.b).select(*columns).checkpoint()  # by a run that stopped
        once, others = (part.select("file_name", *row_key(feed.columns), "arrived_at") for part in split_by_marks(rows, marks, feed))
        if not noted.isEmpty():
            once, others = noted.limit(0), once.unionByName(others).unionByName(noted)
        others = others.groupBy("file_name", "k1", "k2").agg(F.min("arrived_at").alias("arrived_at"))
        self.wh.write(FILES[feed], once.unionByName(others), self.b, packed=True)

    def marks_log(self) -> DataFrame:
        return self.state(MARK_STEP)

    def pending(self, feed: Feed) -> DataFrame:
        """Staged lines that no completed batch has consumed: those of this batch, whenever they arrived.

        Where a mark log was delivered with the lines (batch 0), its time decides as well.
        """
        staged = self.wh.read_all(STAGING[feed]).where(F.col(BATCH) == self.b).drop(BATCH, "sale_month")
        delivered = self.wh.batches(MARK_STEP, 0)
        if delivered.isEmpty():
            return staged
        return past_mark(staged, sales_mark_value(self.marks_log(), feed, default=NOTHING_CONSUMED))

    # -- geography -------------------------------------------------------
    def crosswalk_steps(self, on: DataFrame, off: DataFrame) -> dict[str, Callable[[], None]]:
        def step(level, table):
            return lambda: self.save(table, conform_places([(ONLINE, on), (OFFLINE, off)], self.state(table), level))
        return {t: step(level, t) for level, t in
                ((PROVINCE, "t_map_provinces"), (TOWN, "t_map_towns"), (DISTRICT, "t_map_districts"))}

    def place_steps(self, on: DataFrame, off: DataFrame) -> dict[str, Callable[[], None]]:
        both = on.select("province", "town", "district").unionByName(off.select("province", "town", "district"))
        return {"ce_provinces": partial(self.load_provinces, both), "ce_towns": partial(self.load_towns, both),
                "ce_districts": partial(self.load_districts, both)}

    def load_provinces(self, both: DataFrame) -> None:
        existing = self.state("ce_provinces")
        names = both.where(F.col("province").isNotNull()).select(F.upper("province").alias("province_name")).distinct()
        new = names.join(existing, "province_name", "left_anti")
        xw = self.now("t_map_provinces").groupBy("province_name").agg(F.min("province_id").alias("_xid"))
        new = new.join(xw, "province_name", "left").select(
            "province_name", F.coalesce(F.col("_xid").cast("string"), F.lit("-1")).alias("province_src_id"))
        keyed = assign_keys(new, "province_id", max_key(existing, "province_id"), ["province_name"])
        rows = keyed.select("*", *self.lineage(GEO_SYSTEM, "T_MAP_PROVINCES"))
        self.save("ce_provinces", _with_member(rows, existing, _member(self.wh, "ce_provinces", "province_id"), "province_id"))


    def load_towns(self, both: DataFrame) -> None:
        na = F.lit(NA)
        provinces = self.now("ce_provinces").where(F.col("province_id") != -1)
        existing = self.state("ce_towns")
        names = both.where(F.col("town").isNotNull()).select(
            F.coalesce(F.upper("province"), na).alias("province_name"), F.upper("town").alias("town_name")).distinct()
        new = names.join(existing, ["province_name", "town_name"], "left_anti")
        xw = self.now("t_map_towns").groupBy(
            F.coalesce("province_src_name", na).alias("province_name"), "town_name").agg(F.min("town_id").alias("_xid"))
        new = new.join(xw, ["province_name", "town_name"], "left")
        new = resolve(new, provinces, [("province_name", "province_name")], "province_id")
        new = new.select("province_name", "town_name", "province_id",
                         F.coalesce(F.col("_xid").cast("string"), F.lit("-1")).alias("town_src_id"))
        keyed = assign_keys(new, "town_id", max_key(existing, "town_id"), ["province_name", "town_name"])
        rows = keyed.select("*", *self.lineage(GEO_SYSTEM, "T_MAP_TOWNS"))
        self.save("ce_towns", _with_member(rows, existing, _member(self.wh, "ce_towns", "town_id", ("province_id",)), "town_id"))


    def load_districts(self, both: DataFrame) -> None:
        na = F.lit(NA)
        towns = self.now("ce_towns").where(F.col("town_id") != -1)
        existing = self.state("ce_districts")
        path = ["province_name", "town_name", "district_name"]
        names = both.where(F.col("district").isNotNull()).select(
            F.coalesce(F.upper("province"), na).alias("province_name"),
            F.coalesce(F.upper("town"), na).alias("town_name"),
            F.upper("district").alias("district_name")).distinct()
        new = names.join(existing, path, "left_anti")
        xw = self.now("t_map_districts").groupBy(
            F.coalesce("province_src_name", na).alias("province_name"),
            F.coalesce("town_src_name", na).alias("town_name"), "district_name",
        ).agg(F.min("district_id").alias("_xid"))
        new = new.join(xw, path, "left")
        new = resolve(new, towns, [("province_name", "province_name"), ("town_name", "town_name")], "town_id")
        new = new.select(*path, "town_id", F.coalesce(F.col("_xid").cast("string"), F.lit("-1")).alias("district_src_id"))
        keyed = assign_keys(new, "district_id", max_key(existing, "district_id"), path)
        rows = keyed.select("*", *self.lineage(GEO_SYSTEM, "T_MAP_DISTRICTS"))
        self.save("ce_districts", _with_member(rows, existing, _member(self.wh, "ce_districts", "district_id", ("town_id",)), "district_id"))

    # -- insert-new entities ----------------------------------------------
    def insert_new(self, table: str, candidates: DataFrame, key: str, src_id: str,
                   parents: list[tuple[str, str, list[tuple[str, str]], str]] = (),
                   member_parents: tuple[str, ...] = ()) -> None:
        """Append candidates whose (source_entity, src_id) is new, with keys and parent keys.

        ``parents`` lists (parent table, parent key, [(column, parent column)], name of the key here).
        """
        existing = self.state(table)
        new = candidates.join(existing.select("source_entity", src_id), ["source_entity", src_id], "left_anti")
        for parent_table, parent_key, on, as_name in parents:
            new = resolve(new, self.now(parent_table), on, parent_key, as_name)
        keyed = assign_keys(new, key, max_key(existing, key), ["source_entity", src_id])
        feed_system = F.when(F.col("source_entity") == ONLINE.source_entity, F.lit(ONLINE.source_system)).otherwise(
            F.lit(OFFLINE.source_system))
        rows = keyed.withColumn("source_system", feed_system).withColumn("insert_dt", self.load_date).withColumn(
            "update_dt", self.load_date)
        self.save(table, _with_member(rows, existing, _member(self.wh, table, key, member_parents), key), packed=True)

    def entity_steps(self, on: DataFrame, off: DataFrame) -> dict[str, Callable[[], None]]:
        """The insert-new steps of the normalised layer, by table."""
        return {
            "ce_addresses": lambda: self.insert_new(
                "ce_addresses", ent.addresses_entity(on, off), "address_id", "address_src_id",
                [("ce_districts", "district_id",
                  [("province_name", "province_name"), ("town_name", "town_name"), ("district_name", "district_name")],
                  "district_id")],
                ("district_id",),
            ),
            "ce_product_categories": lambda: self.insert_new(
                "ce_product_categories", ent.categories_entity(on, off), "product_category_id", "product_category_src_id"),
            "ce_product_subcategories": lambda: self.insert_new(
                "ce_product_subcategories", ent.subcategories_entity(on, off), "product_subcategory_id",
                "product_subcategory_src_id",
                [("ce_product_categories", "product_category_id",
                  [("source_entity", "source_entity"), ("product_category_src_id", "product_category_src_id")],
                  "product_category_id")],
                ("product_category_id",),
            ),
            "ce_brands": lambda: self.insert_new("ce_brands", ent.brands_entity(on, off), "brand_id", "brand_src_id"),
            "ce_products": lambda: self.insert_new(
                "ce_products", ent.products_entity(on, off), "product_id", "product_src_id",
                [("ce_brands", "brand_id", [("source_entity", "source_entity"), ("brand_src_id", "brand_src_id")],
                  "brand_id"),
                 ("ce_product_subcategories", "product_subcategory_id",
                  [("source_entity", "source_entity"), ("product_subcategory_src_id", "product_subcategory_src_id")],
                  "product_subcategory_id")],
                ("brand_id", "product_subcategory_id"),
            ),
            "ce_customers": lambda: self.insert_new(
                "ce_customers", ent.customers_entity(on, off), "customer_id", "customer_src_id"),
            "ce_payment_methods": lambda: self.insert_new(
                "ce_payment_methods", ent.payment_methods_entity(on, off), "payment_method_id", "payment_method_src_id"),
            "ce_delivery_methods": lambda: self.insert_new(
                "ce_delivery_methods", ent.delivery_methods_entity(on), "delivery_method_id", "delivery_method_src_id"),
            "ce_deliveries": lambda: self.insert_new(
                "ce_deliveries", ent.deliveries_entity(on).withColumn("source_entity", F.lit(ONLINE.source_entity)),
                "delivery_id", "delivery_src_id",
                [("ce_delivery_methods", "delivery_method_id",
                  [("source_entity", "source_entity"), ("delivery_method_src_id", "delivery_method_src_id")],
                  "delivery_method_id"),
                 ("ce_addresses", "address_id",
                  [("source_entity", "source_entity"), ("address_src_id", "address_src_id")], "address_id")],
                ("delivery_method_id", "address_id"),
            ),
            "ce_stores": lambda: self.insert_new(
                "ce_stores", ent.stores_entity(on, off), "store_id", "store_src_id",
                [("ce_addresses", "address_id",
                  [("source_entity", "source_entity"), ("address_src_id", "address_src_id")], "address_id")],
                ("address_id",),
            ),
        }

    def employees(self, off: DataFrame, seed_history: DataFrame | None) -> None:
        previous = self.state("ce_employees_scd")
        if seed_history is not None and self.wh.latest_batch("ce_employees_scd", self.b - 1) < 0:
            previous = seed_history.select(*previous.columns)
        member = _member(self.wh, "ce_employees_scd", "employee_id",
                         start_dt=F.lit(DEFAULT_DATE).cast("timestamp_ntz"), end_dt=F.lit(OPEN_END).cast("timestamp_ntz"),
                         is_active=True)
        merged = merge_history(previous, employee_batches(off, "refresh_dt"))
        snapshot = _with_member(merged, previous, member, "employee_id")
        before = previous.count()
        self.save("ce_employees_scd", snapshot, count=lambda n: max(n - before, 0))

    def sales(self, on: DataFrame, off: DataFrame) -> None:
        existing = self.state("ce_sales")
        customers = self.now("ce_customers")
        products = self.now("ce_products")
        payments = self.now("ce_payment_methods")
        stores = self.now("ce_stores")
        branches = []
        for feed, lines in ((ONLINE, on), (OFFLINE, off)):
            typed = type_lines(lines, feed)
            # Small tables come first: what they resolve no longer travels as text when large ones shuffle the lines.
            typed = resolve(typed, payments, [("source_entity", "source_entity"), ("payment_method", "payment_method_src_id")],
                            "payment_method_id")
            typed = resolve(typed, stores, [("source_entity", "source_entity"), ("store_src_id", "store_src_id")], "store_id")
            if feed is ONLINE:
                # Only online lines have a delivery; in-store lines never enter this join,
                # so their shared -1 cannot pile up in one shuffle partition.
                typed = resolve(typed, self.now("ce_deliveries"), [("order_id", "delivery_src_id")], "delivery_id")
                typed = typed.withColumn("employee_id", F.lit(-1).cast("bigint"))
            else:
                staff = self.now("ce_employees_scd").where(F.col("employee_id") != -1).groupBy("employee_src_id").agg(
                    F.max("employee_id").alias("employee_id"))
                typed = resolve(typed, staff, [("emp_id", "employee_src_id")], "employee_id")
                typed = typed.withColumn("delivery_id", F.lit(-1).cast("bigint"))
            typed = resolve(typed, customers, [("source_entity", "source_entity"), ("client_id", "customer_src_id")], "customer_id")
            typed = resolve(typed, products, [("source_entity", "source_entity"), ("item_id", "product_src_id")], "product_id")
            branches.append(typed.select(
                F.col("order_key").alias("order_id"), "customer_id", "payment_method_id", "delivery_id", "store_id",
                "product_id", "employee_id", "event_dt", "delivery_fee", "retail_price", "quantity", "sale_price",
                F.col("line_id").alias("sale_src_id"), "line_key",
                F.lit(feed.source_system).alias("source_system"), F.lit(feed.source_entity).alias("source_entity"),
                self.load_date.alias("insert_dt"), self.load_date.alias("update_dt"),
            ))
        sales = branches[0].unionByName(branches[1])
        self.save("ce_sales", number_in_place(sales, "sale_id", max_key(existing, "sale_id")), packed=True)

    # -- star --------------------------------------------------------------
    def star_rows(self, table: str, rows: DataFrame, key: str, numbers: DataFrame, member_parents=()) -> None:
        """Add ``rows``, whose keys follow their ``_order``: the numbers that they have in the normalised layer."""
        existing = self.state(table)
        keyed = assign_keys(rows, key, max_key(existing, key), ["_order"], numbered_from=numbers.agg(F.min(numbers.columns[0])))
        member = _member(self.wh, table, key, member_parents)
        self.save(table, _with_member(keyed, existing, member, key), packed=True)

    def star_steps(self) -> dict[str, Callable[[], None]]:
        """The dimension and calendar steps (the fact follows them)."""
        steps: dict[str, Callable[[], None]] = {}
        def star_lineage(entity: str) -> list:
            return self.lineage(NORMALISED_SYSTEM, entity, star=True)

        na = F.lit(NA)

        # Deliveries, flattened with method, address and place.  Names are those of the delivery's own line, as a line
        # without a district still names its town; only the ids come through the chain.
        addresses = self.now("ce_addresses").select("address_id", "district_id")
        districts = self.now("ce_districts").select("district_id", "town_id")
        towns = self.now("ce_towns").select("town_id", "province_id")

        def place(df: DataFrame) -> DataFrame:
            return (df.join(addresses, "address_id", "left").join(districts, "district_id", "left")
                    .join(towns, "town_id", "left"))

        new = self.added("ce_deliveries").where(F.col("delivery_id") != -1)
        methods = self.now("ce_delivery_methods").select("delivery_method_id", "delivery_method_name")
        flat = place(new.join(methods, "delivery_method_id", "left")).select(
            "delivery_method_id", F.coalesce("delivery_method_name", na).alias("delivery_method_name"),
            "address_id", F.coalesce("address", na).alias("address"), "district_id",
            F.coalesce("district_name", na).alias("district_name"), "town_id",
            F.coalesce("town_name", na).alias("town_name"), "province_id",
            F.coalesce("province_name", na).alias("province_name"),
            F.col("delivery_id").cast("string").alias("delivery_src_id"), F.col("delivery_id").alias("_order"),
            *star_lineage("CE_DELIVERIES"))
        steps["dim_deliveries"] = partial(self.star_rows, "dim_deliveries", flat, "delivery_surr_id", new.select("delivery_id"),
                       ("delivery_method_id", "address_id", "district_id", "town_id", "province_id"))

        # Products, flattened with brand, subcategory and category.
        new = self.added("ce_products").where(F.col("product_id") != -1)
        brands = self.now("ce_brands").select("brand_id", "brand_name")
        subs = self.now("ce_product_subcategories").select("product_subcategory_id", "product_subcategory_name", "product_category_id")
        cats = self.now("ce_product_categories").select("product_category_id", "product_category_name")
        flat = new.join(brands, "brand_id", "left").join(subs, "product_subcategory_id", "left").join(
            cats, "product_category_id", "left").select(
            "brand_id", F.coalesce("brand_name", na).alias("brand_name"), "product_subcategory_id",
            F.coalesce("product_subcategory_name", na).alias("product_subcategory_name"),
            F.coalesce("product_category_id", F.lit(-1).cast("bigint")).alias("product_category_id"),
            F.coalesce("product_category_name", na).alias("product_category_name"), "product_name",
            F.col("product_id").cast("string").alias("product_src_id"), F.col("product_id").alias("_order"),
            *star_lineage("CE_PRODUCTS"))
        steps["dim_products"] = partial(self.star_rows, "dim_products", flat, "product_surr_id", new.select("product_id"),
                       ("brand_id", "product_subcategory_id", "product_category_id"))

        # Customers.
        new = self.added("ce_customers").where(F.col("customer_id") != -1)
        flat = new.select("first_name", "last_name", "email", "phone_number", "gender", "birthdate_dt",
                          F.col("customer_id").cast("string").alias("customer_src_id"), F.col("customer_id").alias("_order"),
                          *star_lineage("CE_CUSTOMERS"))
        steps["dim_customers"] = partial(self.star_rows, "dim_customers", flat, "customer_surr_id", new.select("customer_id"))

        # Employees: the dimension mirrors the normalised history, one key per employee.
        steps["dim_employees_scd"] = self.employee_dimension

        # Payments.
        new = self.added("ce_payment_methods").where(F.col("payment_method_id") != -1)
        flat = new.select("payment_name", F.col("payment_method_id").cast("string").alias("payment_src_id"),
                          F.col("payment_method_id").alias("_order"), *star_lineage("CE_PAYMENT_METHODS"))
        steps["dim_payments"] = partial(self.star_rows, "dim_payments", flat, "payment_surr_id", new.select("payment_method_id"))

        # Stores, flattened with address and place; web shops follow the unknown chain.
        new = self.added("ce_stores").where(F.col("store_id") != -1)
        flat = place(new).select(
            "address_id", F.coalesce("address", na).alias("address"),
            F.coalesce("district_id", F.lit(-1).cast("bigint")).alias("district_id"),
            F.coalesce("district_name", na).alias("district_name"),
            F.coalesce("town_id", F.lit(-1).cast("bigint")).alias("town_id"), F.coalesce("town_name", na).alias("town_name"),
            F.coalesce("province_id", F.lit(-1).cast("bigint")).alias("province_id"),
            F.coalesce("province_name", na).alias("province_name"), "store_name", "email", "website",
            F.col("store_id").cast("string").alias("store_src_id"), F.col("store_id").alias("_order"),
            *star_lineage("CE_STORES"))
        steps["dim_stores"] = partial(self.star_rows, "dim_stores", flat, "store_surr_id", new.select("store_id"),
                       ("address_id", "district_id", "town_id", "province_id"))

        steps["dim_time_day"] = self.calendar
        return steps

    def employee_dimension(self) -> None:
        history = self.now("ce_employees_scd").where(F.col("employee_id") != -1)
        previous = self.state("dim_employees_scd")
        known = previous.where(F.col("employee_surr_id") != -1).groupBy("employee_src_id").agg(
            F.max("employee_surr_id").alias("employee_surr_id"))
        people = history.select(F.col("employee_id").cast("string").alias("employee_src_id"), "employee_id").distinct()
        newcomers = people.join(known, "employee_src_id", "left_anti")
        new_keys = assign_keys(newcomers, "employee_surr_id", max_key(previous, "employee_surr_id"), ["employee_id"],
                               ordered=True).drop("employee_id")
        keys = known.unionByName(new_keys)
        # Versions already in the dimension keep their audit times; closing one only
        # changes its end and active flag.
        stamps = previous.select("employee_src_id", "start_dt", F.col("insert_dt").alias("_ins"),
                                 F.col("update_dt").alias("_upd"))
        rows = history.withColumn("employee_src_id", F.col("employee_id").cast("string")).join(
            keys, "employee_src_id").join(stamps, ["employee_src_id", "start_dt"], "left").select(
            "employee_surr_id", *ATTRIBUTES, "start_dt", "end_dt", "is_active", "employee_src_id",
            F.lit(NORMALISED_SYSTEM).alias("source_system"), F.lit("CE_EMPLOYEES_SCD").alias("source_entity"),
            F.coalesce("_ins", self.load_time).alias("insert_dt"), F.coalesce("_upd", self.load_time).alias("update_dt"))
        member = _member(self.wh, "dim_employees_scd", "employee_surr_id",
                         start_dt=F.lit(DEFAULT_DATE).cast("timestamp_ntz"), end_dt=F.lit(OPEN_END).cast("timestamp_ntz"),
                         is_active=True, insert_dt=F.lit(DEFAULT_DATE).cast("timestamp_ntz"),
                         update_dt=F.lit(DEFAULT_DATE).cast("timestamp_ntz"))
        snapshot = rows.unionByName(member)
        before = previous.count()
        self.save("dim_employees_scd", snapshot, count=lambda n: max(n - before, 0))

    def calendar(self) -> None:
        existing = self.state("dim_time_day")
        span = [self.wh.batches(STAGING[f], self.b).select(F.col("sales_date").cast("date").alias("d")) for f in (ONLINE, OFFLINE)]
        days = span[0].unionByName(span[1]).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        bounds = days.select(F.trunc("lo", "year").alias("lo"), F.date_add(F.add_months(F.trunc("hi", "year"), 12), -1).alias("hi"))
        dates = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_id"))
        new = dates.join(existing.select("date_id"), "date_id", "left_anti")
        cal = calendar_columns(F.col("date_id"))
        self.save("dim_time_day", new.select("date_id", *[c.alias(n) for n, c in cal.items()]))

    def fact(self) -> None:
        existing = self.state("fct_sales_dd")
        sales = self.added("ce_sales")

        def star_key(df: DataFrame, dim: str, surr: str, fk: str) -> DataFrame:
            members = self.now(dim).where(F.col(surr) != -1).select(F.col(self._src(dim)).cast("bigint").alias("_n"), F.col(surr).alias("_s"))
            runs = key_runs(members, "_n", "_s")
            if runs is not None:
                # The dimension follows the numbers of the normalised layer without a gap, so no sale has to be shuffled.
                return df.withColumn(fk, key_from_runs(F.col(fk), runs))
            lookup = self.now(dim).where(F.col(surr) != -1).select(F.col(surr).alias("_s"), F.col(self._src(dim)).alias("_src"))
            out = df.join(lookup, df[fk].cast("string") == lookup["_src"], "left")
            return out.select(*[df[c] for c in df.columns if c != fk],
                              F.when(df[fk] == -1, F.lit(-1)).otherwise(F.coalesce(lookup["_s"], F.lit(-1))).cast("bigint").alias(fk))

        df = sales
        df = star_key(df, "dim_customers", "customer_surr_id", "customer_id")
        df = star_key(df, "dim_payments", "payment_surr_id", "payment_method_id")
        df = star_key(df, "dim_stores", "store_surr_id", "store_id")
        df = star_key(df, "dim_products", "product_surr_id", "product_id")
        emp = self.now("dim_employees_scd").where(F.col("employee_surr_id") != -1).groupBy("employee_src_id").agg(
            F.max("employee_surr_id").alias("_s"))
        df = df.join(emp, df["employee_id"].cast("string") == emp["employee_src_id"], "left").select(
            *[df[c] for c in df.columns if c != "employee_id"],
            F.when(df["employee_id"] == -1, F.lit(-1)).otherwise(F.coalesce(emp["_s"], F.lit(-1))).cast("bigint").alias("employee_id"))
        online = df.where(F.col("delivery_id") != -1)
        instore = df.where(F.col("delivery_id") == -1)
        online = star_key(online, "dim_deliveries", "delivery_surr_id", "delivery_id")
        # Sales are dealt by month before the columns that follow from others are added.
        df = online.unionByName(instore).select(
            "sale_id", "order_id", "event_dt", "customer_id", "payment_method_id", "delivery_id", "store_id", "product_id",
            "employee_id", "delivery_fee", "retail_price", "quantity", "sale_price", "source_entity",
            F.date_format("event_dt", "yyyy_MM").alias("month")).hint("rebalance", "month")
        rows = df.select(
            "order_id", "event_dt", "customer_id", "payment_method_id", "delivery_id", "store_id", "product_id",
            "employee_id", "delivery_fee", "retail_price", "quantity", "sale_price",
            total_price(F.col("sale_price"), F.col("quantity")).alias("fct_total_price"),
            discount(F.col("retail_price"), F.col("sale_price")).alias("fct_discount"),
            F.when(F.col("source_entity") == ONLINE.source_entity, ONLINE.channel).otherwise(OFFLINE.channel).alias("channel"),
            F.col("sale_id").cast("string").alias("sale_src_id"), F.col("sale_id").alias("_order"), "month",
            *self.lineage(NORMALISED_SYSTEM, "CE_SALES", star=True))
        keyed = assign_keys(rows, "sale_surr_id", max_key(existing, "sale_surr_id"), ["_order"],
                            numbered_from=sales.agg(F.min("sale_id")))
        self.save("fct_sales_dd", keyed, {"month": F.col("month")}, packed=True)

    @staticmethod
    def _src(dim: str) -> str:
        return {"dim_customers": "customer_src_id", "dim_payments": "payment_src_id", "dim_stores": "store_src_id",
                "dim_products": "product_src_id", "dim_deliveries": "delivery_src_id"}[dim]

    # -- marks and audit ----------------------------------------------------
    def advance_marks(self, consumed: dict[Feed, DataFrame]) -> None:
        log = self.marks_log()
        current = current_load_marks(log)
        rows = []
        for feed, lines in consumed.items():
            old = sales_mark_value(log, feed, default=NOTHING_CONSUMED)
            newest = lines.agg(F.max("refresh_dt")).first()[0]
            mark = max(old, newest) if newest is not None else old
            rows.append((feed.source_entity, SALES_TARGET, SALES_PROCEDURE, mark))
        spark = self.wh.spark
        sales = spark.createDataFrame(rows, "source_table_name string, target_table_name string, procedure_name string, latest_load_ts timestamp_ntz")
        others = current.join(sales.select(*TRIPLE), list(TRIPLE), "left_anti")
        self.save(MARK_STEP, others.unionByName(sales))

    def write_log(self) -> None:
        """Store what was recorded since the last call, beside the rows that the batch has in the log already."""
        day = datetime.fromisoformat(self.load_ts)
        rows = [(day, f"{step.upper()}_LOAD", n, message, i, begin, end) for i, (step, n, message, begin, end) in enumerate(self.log, 1)]
        df = self.wh.spark.createDataFrame(rows, TABLES["mta_logs"].ddl)
        earlier = self.wh.read_all("mta_logs").where(F.col(BATCH) == self.b).select(*df.columns).checkpoint()
        self.wh.write("mta_logs", earlier.unionByName(df), self.b)
        self.log.clear()

    @contextmanager
    def failures_logged(self) -> Iterator[None]:
        """Log a failing step with its error, then let the error go on."""
        try:
            yield
        except LoadInterrupted:
            raise
        except Exception as exc:
            self.record(self.failed_step or MARK_STEP, 0, f"{type(exc).__name__}: {exc}")
            self.write_log()
            raise

    # -- whole loads ----------------------------------------------------------
    def stage_feeds(self, online_rows: DataFrame, offline_rows: DataFrame) -> None:
        """Stage delivered rows (feed columns, ``file_name``, ``arrived_at``) of both feeds."""
        with self.failures_logged(), months_side_by_side(self.wh.spark):
            self.in_parallel({"src_sales_online": lambda: self.stage(ONLINE, online_rows),
                              "src_sales_offline": lambda: self.stage(OFFLINE, offline_rows)})

    def is_idle(self, on: DataFrame, off: DataFrame) -> bool:
        return on.isEmpty() and off.isEmpty()

    def load(self, seed_history: DataFrame | None = None) -> LoadResult:
        """Load what this batch has staged into all other tables; the marks move last."""
        with self.failures_logged():
            on, off = self.pending(ONLINE), self.pending(OFFLINE)
            if self.is_idle(on, off):
                # Every later step would insert nothing.
                for name in STEPS:
                    if name not in self.rows and name != MARK_STEP:
                        self.record(name, 0)
                self.advance_marks({ONLINE: on, OFFLINE: off})
            else:
                steps = {**self.crosswalk_steps(on, off), **self.entity_steps(on, off), **self.place_steps(on, off),
                         "ce_employees_scd": lambda: self.employees(off, seed_history),
                         "ce_sales": lambda: self.sales(on, off),
                         "fct_sales_dd": self.fact,
                         MARK_STEP: lambda: self.advance_marks({ONLINE: on, OFFLINE: off})}
                for wave in WAVES[1:]:
                    # A table's files are listed when its DataFrame is created, so the star
                    # steps are built only once the normalised layer of this batch is written.
                    available = self.star_steps() if wave[0] in STAR_WAVE else steps
                    self.in_parallel({name: available[name] for name in wave})
        self.write_log()
        return LoadResult(self.b, self.load_ts, dict(self.rows))


def load_warehouse(
    wh: Warehouse,
    online_rows: DataFrame,
    offline_rows: DataFrame,
    load_ts: str,
    seed_history: DataFrame | None = None,
    stop_after: str | None = None,
) -> LoadResult:
    """Load one batch of delivered feed rows (feed columns, ``file_name``, ``arrived_at``).

    Steps, in order: stage both feeds; place crosswalks; places; addresses and
    the other entities; employee history; sales; the star dimensions, calendar
    and fact; then the marks.  Rows per step go to the audit log; a failing step
    is logged with its error and re-raised, leaving the marks where they were.
    """
    run = LoadRun(wh, next_batch(wh), load_ts, stop_after)
    run.stage_feeds(online_rows, offline_rows)
    return run.load(seed_history)

"""Data-quality checks of a loaded warehouse and of staged feed values.

* ``check_missing_rows``: per table, keys expected from staging minus rows loaded.
* ``check_duplicate_keys``: per table, natural keys that occur more than once.
* ``check_summary``: pass or fail per suite; absolute values, so errors never cancel.
* ``check_foreign_keys``: orphan references per link.
* ``check_constraints``: staged values that break not-null, type or uniqueness rules.

Each check is one union of aggregates evaluated as a single Spark job, not a
loop of driver-side counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean, composite_key
from tillroll.schemas import ONLINE, Feed

MISSING_TABLES = (
    "ce_provinces", "ce_towns", "ce_districts", "ce_addresses", "ce_product_categories", "ce_product_subcategories",
    "ce_brands", "ce_delivery_methods", "ce_products", "ce_customers", "ce_deliveries", "ce_payment_methods",
    "ce_employees_scd", "ce_stores", "ce_sales", "dim_products", "dim_customers", "dim_deliveries", "dim_payments",
    "dim_employees_scd", "dim_stores", "fct_sales_dd",
)

# Normalised table each star table copies (its expected count is the same).
STAR_SOURCE = {
    "dim_products": "ce_products", "dim_customers": "ce_customers", "dim_deliveries": "ce_deliveries",
    "dim_payments": "ce_payment_methods", "dim_employees_scd": "ce_employees_scd", "dim_stores": "ce_stores",
    "fct_sales_dd": "ce_sales",
}

KEYS = {
    "ce_provinces": "province_id", "ce_towns": "town_id", "ce_districts": "district_id", "ce_addresses": "address_id",
    "ce_product_categories": "product_category_id", "ce_product_subcategories": "product_subcategory_id",
    "ce_brands": "brand_id", "ce_delivery_methods": "delivery_method_id", "ce_products": "product_id",
    "ce_customers": "customer_id", "ce_deliveries": "delivery_id", "ce_payment_methods": "payment_method_id",
    "ce_employees_scd": "employee_id", "ce_stores": "store_id", "ce_sales": "sale_id",
    "dim_products": "product_surr_id", "dim_customers": "customer_surr_id", "dim_deliveries": "delivery_surr_id",
    "dim_payments": "payment_surr_id", "dim_employees_scd": "employee_surr_id", "dim_stores": "store_surr_id",
    "fct_sales_dd": "sale_surr_id",
}

SRC_IDS = {
    "ce_provinces": "province_src_id", "ce_towns": "town_src_id", "ce_districts": "district_src_id",
    "ce_addresses": "address_src_id", "ce_product_categories": "product_category_src_id",
    "ce_product_subcategories": "product_subcategory_src_id", "ce_brands": "brand_src_id",
    "ce_delivery_methods": "delivery_method_src_id", "ce_products": "product_src_id",
    "ce_customers": "customer_src_id", "ce_deliveries": "delivery_src_id",
    "ce_payment_methods": "payment_method_src_id", "ce_employees_scd": "employee_src_id",
    "ce_stores": "store_src_id", "ce_sales": "sale_src_id", "dim_products": "product_src_id",
    "dim_customers": "customer_src_id", "dim_deliveries": "delivery_src_id", "dim_payments": "payment_src_id",
    "dim_employees_scd": "employee_src_id", "dim_stores": "store_src_id", "fct_sales_dd": "sale_src_id",
}


def _natural_keys(online: DataFrame, offline: DataFrame) -> list[tuple[str, DataFrame, Column]]:
    """(table, staged lines, natural key) for every table and feed; a line without the key adds nothing."""
    subcategory = F.when(F.col("subcategory_id").isNotNull(), composite_key("category_id", "subcategory_id"))
    keys = []
    for lines in (online, offline):
        keys += [
            ("ce_product_categories", lines, F.col("category_id")), ("ce_product_subcategories", lines, subcategory),
            ("ce_brands", lines, F.col("brand")), ("ce_products", lines, F.col("item_id")),
            ("ce_customers", lines, F.col("client_id")), ("ce_payment_methods", lines, F.col("payment_method")),
        ]
    keys += [
        ("ce_addresses", online, composite_key("province_id", "town_id", "district_id", "delivery_address")),
        ("ce_delivery_methods", online, F.col("delivery_method")), ("ce_deliveries", online, F.col("order_id")),
        ("ce_stores", online, F.col("shop_online_address")),
        ("ce_addresses", offline, F.col("shop_name")), ("ce_stores", offline, F.col("shop_name")),
        ("ce_employees_scd", offline, F.col("emp_id")),
    ]
    places = online.select("province", "town", "district").unionByName(offline.select("province", "town", "district"))
    province, town = clean("province"), clean("town")
    return keys + [
        ("ce_provinces", places, F.upper("province")),
        ("ce_towns", places, F.when(F.col("town").isNotNull(), F.struct(province, town))),
        ("ce_districts", places, F.when(F.col("district").isNotNull(), F.struct(province, town, F.upper("district")))),
    ]


def expected_rows(online: DataFrame, offline: DataFrame) -> DataFrame:
    """``table_name, expected``: how many rows the staged lines give each table of the normalised layer and of the star.

    Every key is counted on its own, which reads its columns only and shuffles each different value once per task.
    """
    parts = [lines.agg(F.count_distinct(key).alias("n")).select(F.lit(table).alias("table_name"), "n")
             for table, lines, key in _natural_keys(online, offline)]
    parts += [lines.agg(F.count("*").alias("n")).select(F.lit("ce_sales").alias("table_name"), "n") for lines in (online, offline)]
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.sum("n").cast("bigint").alias("expected"))
    # A star table copies a normalised one, so it expects as many rows.
    copies = {table: [table, *(star for star, source in STAR_SOURCE.items() if source == table)] for table in KEYS if table not in STAR_SOURCE}
    copied = F.create_map(*(x for table, copies_of in copies.items() for x in (F.lit(table), F.array(*map(F.lit, copies_of)))))
    return counts.select(F.explode(copied[F.col("table_name")]).alias("table_name"), "expected")


def loaded_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_loaded``: rows of every table, unknown members and closed employee versions excluded."""
    parts = []
    for name in MISSING_TABLES:
        t = tables[name].where(F.col(KEYS[name]) != -1)
        if name in ("ce_employees_scd", "dim_employees_scd"):
            t = t.where(F.col("is_active"))
        parts.append(t.agg(F.count("*").alias("n_loaded")).select(F.lit(name).alias("table_name"), "n_loaded"))
    return reduce(DataFrame.unionByName, parts)


def check_missing_rows(staged_online: DataFrame, staged_offline: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows loaded, and the rows that staging gives it minus these."""
    return loaded_rows(tables).join(expected_rows(staged_online, staged_offline), "table_name", "left").select(
        "table_name", "n_loaded", (F.coalesce("expected", F.lit(0)) - F.col("n_loaded")).cast("bigint").alias("n_rows"))


def duplicate_key_detail(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per duplicated natural key: (table_name, src_id, n_copies), fully distributed."""
    parts = []
    for name in MISSING_TABLES:
        t = tables[name].where(F.col(KEYS[name]) != -1)
        keys = [F.col(SRC_IDS[name]).alias("src_id"), F.col("source_entity")]
        if name in ("ce_employees_scd", "dim_employees_scd"):
            t = t.where(F.col("is_active"))
        if name == "ce_sales":
            keys.append(F.col("event_dt"))
        parts.append(
            t.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1).select(
                F.lit(name).alias("table_name"), "src_id", "n_copies")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_duplicate_keys(detail: DataFrame) -> DataFrame:
    """Per table of :func:`duplicate_key_detail`: number of duplicated keys and their source ids as '{a,b}', or 'NO DUPLICATES'."""
    per_table = detail.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.concat(F.lit("{"), F.array_join(F.array_sort(F.collect_list("src_id")), ","), F.lit("}")).alias("ids"),
    )
    names = detail.sparkSession.createDataFrame([(n,) for n in MISSING_TABLES], "table_name string")
    return names.join(per_table, "table_name", "left").select(
        "table_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(F.col("n_rows").isNull(), F.lit("NO DUPLICATES")).otherwise(F.col("ids")).alias("duplicate_values"),
    )


def check_summary(missing: DataFrame | None, duplicates: DataFrame | None) -> DataFrame:
    """Per suite: sum of |n_rows| and 'TEST PASSED' / 'TEST FAILED', or 'NOT PERFORMED' when not run."""
    spark = (missing or duplicates).sparkSession
    parts = []
    for name, result in (("mta_missing_data_test", missing), ("mta_unique_data_test", duplicates)):
        if result is None:
            parts.append(spark.createDataFrame([(name, None, "NOT PERFORMED")], "test_name string, failures bigint, test_status string"))
            continue
        agg = result.agg(F.coalesce(F.sum(F.abs("n_rows")), F.lit(0)).cast("bigint").alias("failures"))
        parts.append(agg.select(
            F.lit(name).alias("test_name"), "failures",
            F.when(F.col("failures") == 0, F.lit("TEST PASSED")).otherwise(F.lit("TEST FAILED")).alias("test_status")))
    return parts[0].unionByName(parts[1])


FOREIGN_KEYS = (
    ("ce_towns", "province_id", "ce_provinces", "province_id"),
    ("ce_districts", "town_id", "ce_towns", "town_id"),
    ("ce_addresses", "district_id", "ce_districts", "district_id"),
    ("ce_product_subcategories", "product_category_id", "ce_product_categories", "product_category_id"),
    ("ce_products", "brand_id", "ce_brands", "brand_id"),
    ("ce_products", "product_subcategory_id", "ce_product_subcategories", "product_subcategory_id"),
    ("ce_deliveries", "delivery_method_id", "ce_delivery_methods", "delivery_method_id"),
    ("ce_deliveries", "address_id", "ce_addresses", "address_id"),
    ("ce_stores", "address_id", "ce_addresses", "address_id"),
    ("fct_sales_dd", "customer_id", "dim_customers", "customer_surr_id"),
    ("fct_sales_dd", "payment_method_id", "dim_payments", "payment_surr_id"),
    ("fct_sales_dd", "delivery_id", "dim_deliveries", "delivery_surr_id"),
    ("fct_sales_dd", "store_id", "dim_stores", "store_surr_id"),
    ("fct_sales_dd", "product_id", "dim_products", "product_surr_id"),
    ("fct_sales_dd", "employee_id", "dim_employees_scd", "employee_surr_id"),
)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan count per link: child rows whose reference matches no parent key (-1 matches the member)."""
    parts = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pk).alias("_pk")).distinct()
        orphans = tables[child].join(keys, F.col(fk) == F.col("_pk"), "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("n_orphans")).select(
            F.lit(f"{child}.{fk}").alias("link"), "n_orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rules(feed: Feed) -> list[tuple[str, str, Column]]:
    """(column, rule, violation flag) per staged line; NULL-safe flags."""
    def not_castable(c: str, to: str, text: Column | None = None) -> Column:
        raw = F.col(c)
        value = text if text is not None else raw
        return raw.isNotNull() & value.try_cast(to).isNull()

    rules = [(c, "not_null", F.col(c).isNull()) for c in ("id", "order_id", "sales_date", "item_id")]
    rules += [
        ("order_id", "castable", not_castable("order_id", "bigint")),
        ("sales_date", "castable", F.col("sales_date").isNotNull() & F.try_to_date("sales_date", "yyyy-MM-dd").isNull()),
        ("quantity", "castable", not_castable("quantity", "int")),
    ]
    money_cols = ["retail_price", "sale_price"] + (["delivery_fee"] if feed is ONLINE else [])
    for c in money_cols:
        rules.append((c, "castable", not_castable(c, "decimal(10,2)", F.translate(F.col(c), ",", "."))))
    return rules


def check_constraints(lines_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    """Violations per (feed, column, rule) over staged lines; every combination appears."""
    parts = []
    for feed, lines in lines_by_feed.items():
        rules = _rules(feed)
        agg = lines.agg(*[F.count_if(flag).alias(f"{c}|{r}") for c, r, flag in rules])
        names = agg.columns
        counted = agg.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(n) for n in names]), F.array(*[F.col(f"`{n}`") for n in names]))).alias("k", "n"))
        parts.append(counted.select(
            F.lit(feed.name).alias("feed"), F.split_part("k", F.lit("|"), F.lit(1)).alias("column_name"),
            F.split_part("k", F.lit("|"), F.lit(2)).alias("rule"), F.col("n").cast("bigint").alias("n_violations")))
        dup_ids = lines.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup_ids.agg(F.count(F.lit(1)).alias("n_violations")).select(
            F.lit(feed.name).alias("feed"), F.lit("id").alias("column_name"), F.lit("unique").alias("rule"),
            F.col("n_violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Natural-key views of warehouse tables.

Surrogate keys are internal; these views translate them back to the source ids
a person can check against the feeds (customer ``client_id``, product
``item_id``, store name or web address, ...).  They are what checks, exports
and reconciliations compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import Warehouse
from tillroll.schemas import ONLINE

def feed_of_entity() -> F.Column:
    """'online' or 'offline' from a row's source_entity."""
    return F.when(F.col("source_entity") == ONLINE.source_entity, F.lit("online")).otherwise(F.lit("offline"))


def _src(df: DataFrame, key: str, table: DataFrame, table_key: str, src: str, as_name: str) -> DataFrame:
    """Replace surrogate ``key`` by the parent's source id ('-1' for the unknown member)."""
    right = table.select(F.col(table_key).alias("_pk"), F.col(src).alias("_psrc"))
    out = df.join(right, df[key] == right["_pk"], "left")
    return out.select(df["*"], F.when(df[key] == -1, F.lit("-1")).otherwise(right["_psrc"]).alias(as_name))


def known(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key) != -1)


def provinces(wh: Warehouse, upto: int | None = None) -> DataFrame:
    t = _get(wh, "ce_provinces", upto)
    return t.select("province_name", "province_id", "province_src_id", "source_system", "source_entity")


def towns(wh: Warehouse) -> DataFrame:
    return known(wh.current("ce_towns"), "town_id").select(
        "province_name", "town_name", "town_id", "source_system", "source_entity")


def districts(wh: Warehouse) -> DataFrame:
    return known(wh.current("ce_districts"), "district_id").select(
        "province_name", "town_name", "district_name", "district_id", "source_system", "source_entity")


def addresses(wh: Warehouse) -> DataFrame:
    return known(wh.current("ce_addresses"), "address_id").select(
        "source_entity", "address_src_id", "address", "province_name", "town_name", "district_name")


def categories(wh: Warehouse) -> DataFrame:
    return known(wh.current("ce_product_categories"), "product_category_id").select(
        "source_entity", "product_category_src_id", "product_category_name")


def subcategories(wh: Warehouse) -> DataFrame:
    t = known(wh.current("ce_product_subcategories"), "product_subcategory_id")
    t = _src(t, "product_category_id", wh.current("ce_product_categories"), "product_category_id",
             "product_category_src_id", "product_category_src_id")
    return t.select("source_entity", "product_subcategory_src_id", "product_subcategory_name", "product_category_src_id")


def brands(wh: Warehouse) -> DataFrame:
    return known(wh.current("ce_brands"), "brand_id").select("source_entity", "brand_src_id", "brand_name")


def products(wh: Warehouse) -> DataFrame:
    t = known(wh.current("ce_products"), "product_id")
    t = _src(t, "brand_id", wh.current("ce_brands"), "brand_id", "brand_src_id", "brand_src_id")
    t = _src(t, "product_subcategory_id", wh.current("ce_product_subcategories"), "product_subcategory_id",
             "product_subcategory_src_id", "product_subcategory_src_id")
    return t.select("source_entity", "product_src_id", "product_name", "brand_src_id", "product_subcategory_src_id")


def customers(wh: Warehouse) -> DataFrame:
    return known(wh.current("ce_customers"), "customer_id").select(
        "source_entity", "customer_src_id", "first_name", "last_name", "email", "phone_number", "gender", "birthdate_dt")


def payment_methods(wh: Warehouse, upto: int | None = None) -> DataFrame:
    return known(_get(wh, "ce_payment_methods", upto), "payment_method_id").select(
        "source_entity", "payment_method_src_id", "payment_name")


def delivery_methods(wh: Warehouse) -> DataFrame:
    return known(wh.current("ce_delivery_methods"), "delivery_method_id").select(
        "delivery_method_src_id", "delivery_method_name", "source_entity")


def deliveries(wh: Warehouse) -> DataFrame:
    t = known(wh.current("ce_deliveries"), "delivery_id")
    t = _src(t, "delivery_method_id", wh.current("ce_delivery_methods"), "delivery_method_id",
             "delivery_method_src_id", "delivery_method_src_id")
    t = _src(t, "address_id", wh.current("ce_addresses"), "address_id", "address_src_id", "address_src_id")
    return t.select("delivery_src_id", "delivery_method_src_id", "address_src_id")


def stores(wh: Warehouse) -> DataFrame:
    t = known(wh.current("ce_stores"), "store_id")
    t = _src(t, "address_id", wh.current("ce_addresses"), "address_id", "address_src_id", "address_src_id")
    return t.select("source_entity", "store_src_id", "store_name", "email", "website", "address_src_id")


def _get(wh: Warehouse, table: str, upto: int | None) -> DataFrame:
    return wh.current(table) if upto is None else wh.as_of(table, upto)


def sales_natural(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """Normalised sales with every reference as its source id ('-1' for unknown)."""
    t = sales
    t = _src(t, "customer_id", wh.current("ce_customers"), "customer_id", "customer_src_id", "customer_src_id")
    t = _src(t, "product_id", wh.current("ce_products"), "product_id", "product_src_id", "product_src_id")
    t = _src(t, "payment_method_id", wh.current("ce_payment_methods"), "payment_method_id", "payment_method_src_id",
             "payment_src_id")
    t = _src(t, "store_id", wh.current("ce_stores"), "store_id", "store_src_id", "store_src_id")
    t = _src(t, "delivery_id", wh.current("ce_deliveries"), "delivery_id", "delivery_src_id", "delivery_src_id")
    staff = wh.current("ce_employees_scd").groupBy("employee_id").agg(F.max("employee_src_id").alias("employee_src_id"))
    t = _src(t, "employee_id", staff, "employee_id", "employee_src_id", "employee_src_id")
    return t


def _dim_to_natural(wh: Warehouse) -> dict[str, DataFrame]:
    """Per star dimension: surrogate key -> (feed, natural id) through the normalised table."""
    def via(dim: str, surr: str, dim_src: str, ce: str, ce_key: str, ce_src: str) -> DataFrame:
        d = wh.current(dim).select(F.col(surr).alias("_surr"), F.col(dim_src).alias("_ce_key"))
        c = wh.current(ce).select(F.col(ce_key).cast("string").alias("_ce_key"), F.col(ce_src).alias("_nat"),
                                  "source_entity")
        return d.join(c, "_ce_key").select("_surr", "_nat", "source_entity")

    staff = wh.current("ce_employees_scd").groupBy(F.col("employee_id").cast("string").alias("_ce_key")).agg(
        F.max("employee_src_id").alias("_nat"))
    emp = wh.current("dim_employees_scd").select(F.col("employee_surr_id").alias("_surr"),
                                                 F.col("employee_src_id").alias("_ce_key")).distinct()
    return {
        "customer_id": via("dim_customers", "customer_surr_id", "customer_src_id", "ce_customers", "customer_id", "customer_src_id"),
        "product_id": via("dim_products", "product_surr_id", "product_src_id", "ce_products", "product_id", "product_src_id"),
        "payment_method_id": via("dim_payments", "payment_surr_id", "payment_src_id", "ce_payment_methods",
                                 "payment_method_id", "payment_method_src_id"),
        "store_id": via("dim_stores", "store_surr_id", "store_src_id", "ce_stores", "store_id", "store_src_id"),
        "delivery_id": via("dim_deliveries", "delivery_surr_id", "delivery_src_id", "ce_deliveries", "delivery_id",
                           "delivery_src_id"),
        "employee_id": emp.join(staff, "_ce_key").select("_surr", "_nat"),
    }


def fact_natural(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Fact rows with channel, line id and every star key translated to its source id."""
    sales = wh.current("ce_sales").select(
        "sale_id", F.col("sale_src_id").alias("line_id"), F.col("source_entity").alias("_sale_entity"))
    t = fact.withColumn("sale_id", F.col("sale_src_id").cast("bigint")).join(sales, "sale_id", "left").drop("sale_id")
    for fk, lookup in _dim_to_natural(wh).items():
        right = lookup.select(F.col("_surr").alias(f"_s_{fk}"), F.col("_nat").alias(f"_n_{fk}"))
        t = t.join(right, t[fk] == right[f"_s_{fk}"], "left").withColumn(
            f"nat_{fk}", F.when(F.col(fk) == -1, F.lit("-1")).otherwise(F.col(f"_n_{fk}"))
        ).drop(f"_s_{fk}", f"_n_{fk}")
    return t.withColumn(
        "channel", F.when(F.col("_sale_entity") == ONLINE.source_entity, F.lit("online")).otherwise(F.lit("offline")))


FACT_LINE_COLUMNS = (
    "channel", "line_id", "order_id", "event_dt", "customer_src_id", "product_src_id", "store_src_id",
    "employee_src_id", "retail_price", "sale_price", "quantity", "delivery_fee", "total_price", "discount",
)


def fact_lines(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Fact rows in the line layout used to compare loads with the feeds."""
    t = fact_natural(wh, fact)

    def source_id(fk: str) -> F.Column:
        # An unknown reference came from a missing source id.
        return F.when(F.col(fk) == "-1", F.lit(None).cast("string")).otherwise(F.col(fk))

    return t.select(
        "channel", "line_id", "order_id", "event_dt",
        source_id("nat_customer_id").alias("customer_src_id"), source_id("nat_product_id").alias("product_src_id"),
        source_id("nat_store_id").alias("store_src_id"), source_id("nat_employee_id").alias("employee_src_id"),
        "retail_price", "sale_price", "quantity", "delivery_fee",
        F.col("fct_total_price").alias("total_price"), F.col("fct_discount").alias("discount"),
    )


def staged_sale_lines(wh: Warehouse) -> DataFrame:
    """Typed sale lines read from a loaded warehouse's staging tables.

    Staging already holds one row per distinct line with its refresh time, so
    reports run from here skip the de-duplication shuffle over the raw feeds.
    """
    from tillroll.operators.sales import type_lines
    from tillroll.schemas import OFFLINE

    online = type_lines(wh.current("src_sales_online"), ONLINE)
    offline = type_lines(wh.current("src_sales_offline"), OFFLINE)
    return online.unionByName(offline)

"""Business reports over typed sale lines (see ``operators.sales.sale_lines``).

Revenue is ``sum(total_price)``; as the feeds carry no cost, margin is the proxy
``sum((sale_price - retail_price) * quantity)``.  Products and brands are keyed
per feed in the warehouse, so reports that compare across channels group by
upper-cased name.  Every report is a set of hash aggregates (partial aggregation
map-side) and, where a share or rank is needed, a window over the already
aggregated rows, never over the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_columns
from tillroll.functions.text import clean

REVENUE_TYPE = "decimal(20,2)"


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side has a fixed size of one row, so it is broadcast; the join is
    an equi-join on a constant key (a hash lookup), not a nested loop.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def revenue(c: Column | str = "total_price") -> Column:
    return F.sum(c).cast(REVENUE_TYPE)


def margin_vs_retail() -> Column:
    return F.sum((F.col("sale_price") - F.col("retail_price")) * F.col("quantity")).cast(REVENUE_TYPE)


def _ranked(agg: DataFrame, value: str, k: int, name: str = "product_name") -> DataFrame:
    """Top k rows by value descending, ties by name; rank 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
    k rows per partition, so the numbering window only ever sees k rows.
    """
    order = [F.col(value).desc(), F.col(name).asc()]
    top = agg.where(F.col(value).isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_price_and_margin_items(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest sale price and the k with the highest unit margin."""
    per_product = sales.groupBy(clean("item_name").alias("product_name")).agg(
        F.max("sale_price").alias("price"),
        F.max(F.col("sale_price") - F.col("retail_price")).cast("decimal(10,2)").alias("margin"),
    )
    price = _ranked(per_product.select("product_name", F.col("price").alias("value")), "value", k)
    margin = _ranked(per_product.select("product_name", F.col("margin").alias("value")), "value", k)
    return (
        price.select(F.lit("price").alias("ranking"), "rank", "product_name", "value")
        .unionByName(margin.select(F.lit("margin").alias("ranking"), "rank", "product_name", "value"))
    )


def most_profitable_items(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest margin against retail, with revenue and units."""
    per_product = sales.groupBy(clean("item_name").alias("product_name")).agg(
        margin_vs_retail().alias("margin_vs_retail"),
        revenue().alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    return _ranked(per_product, "margin_vs_retail", k).select(
        "rank", "product_name", "margin_vs_retail", "revenue", "units"
    )


def category_popularity(sales: DataFrame) -> DataFrame:
    """Lines, units and share of all units per category and subcategory."""
    agg = sales.groupBy(
        clean("category").alias("category_name"), clean("subcategory").alias("subcategory_name")
    ).agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("units"))
    total = Window.partitionBy()
    return agg.withColumn("unit_share", (F.col("units") / F.sum("units").over(total)).cast("double"))


def categories_by_weekday(sales: DataFrame) -> DataFrame:
    """Units per ISO weekday and category, ranked within the day (ties share a rank)."""
    dated = sales.where(F.col("event_dt").isNotNull())
    cal = calendar_columns(F.col("event_dt"))
    agg = dated.groupBy(
        cal["day_of_week_number"].alias("day_of_week_number"),
        clean("category").alias("category_name"),
    ).agg(F.sum("quantity").cast("bigint").alias("units"), F.min("event_dt").alias("_any_day"))
    day = Window.partitionBy("day_of_week_number").orderBy(F.col("units").desc_nulls_last())
    return agg.select(
        "day_of_week_number",
        F.upper(F.date_format("_any_day", "EEEE")).alias("day_name"),
        "category_name",
        "units",
        F.rank().over(day).cast("int").alias("day_rank"),
    )


def product_price_spread(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the widest range of sale prices, with spread statistics."""
    per_product = sales.groupBy(clean("item_name").alias("product_name")).agg(
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
        F.stddev_samp(F.col("sale_price").cast("double")).alias("price_stddev"),
    ).withColumn("price_range", (F.col("max_price") - F.col("min_price")).cast("decimal(10,2)"))
    return _ranked(per_product, "price_range", k).select(
        "rank", "product_name", "min_price", "max_price", "price_range", "price_stddev"
    )


def purchases_by_gender(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, units and revenue per customer gender and category.

    ``customers`` holds one row per (feed, client_id) with the customer's gender
    as loaded.  Lines are first reduced to one row per (feed, client, order,
    category), so the join to customers moves orders, not lines.
    """
    per_order = sales.groupBy(
        "feed", "client_id", "order_id", clean("category").alias("category_name")
    ).agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    genders = customers.select("feed", "client_id", F.col("gender").alias("customer_gender"))
    joined = per_order.join(genders, ["feed", "client_id"], "left")
    # The customer's gender is already upper-cased (or 'n. a.') by the customer entity.
    gender = F.when(F.col("client_id").isNull(), F.lit("n. a.")).otherwise(
        F.coalesce(F.col("customer_gender"), F.lit("n. a.")))
    return joined.groupBy(gender.alias("gender"), "category_name").agg(
        F.count_distinct(F.when(F.col("client_id").isNotNull(), F.struct("feed", "client_id"))).alias("customers"),
        F.count_distinct(F.struct("feed", "order_id")).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        revenue("revenue").alias("revenue"),
    )


def order_rollup(sales: DataFrame) -> DataFrame:
    """One row per (feed, order): date, lines, units, goods value, fee counted once."""
    return sales.where(F.col("order_id").isNotNull()).groupBy("feed", "channel", "order_id").agg(
        F.min("event_dt").alias("order_date"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue().alias("goods_total"),
        F.sum((F.col("sale_price") - F.col("retail_price")) * F.col("quantity")).alias("_margin"),
        F.max("delivery_fee").alias("delivery_fee"),
    )


def order_totals(sales: DataFrame) -> DataFrame:
    orders = order_rollup(sales)
    return orders.select(
        "feed", "order_id", "order_date", "n_lines", "units", "goods_total", "delivery_fee",
        (F.coalesce("goods_total", F.lit(0)) + F.coalesce("delivery_fee", F.lit(0)))
        .cast(REVENUE_TYPE).alias("order_total"),
    )


def channel_profitability(sales: DataFrame) -> DataFrame:
    """Online against in-store: lines, orders, units, revenue, margin and delivery fees.

    The fee belongs to the order but is repeated on its lines, so it is taken once
    per order (its largest value) before summing.
    """
    per_order = sales.groupBy("channel", "order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
        F.sum((F.col("sale_price") - F.col("retail_price")) * F.col("quantity")).alias("margin"),
        F.max("delivery_fee").alias("fee"),
    )
    agg = per_order.groupBy("channel").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count("order_id").alias("n_orders"),
        F.sum("units").cast("bigint").alias("units"),
        revenue("revenue").alias("revenue"),
        F.sum("margin").cast(REVENUE_TYPE).alias("margin_vs_retail"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(REVENUE_TYPE).alias("delivery_fees"),
    )
    return agg.withColumn("revenue_per_order", (F.col("revenue") / F.col("n_orders")).cast("double"))


def sales_seasonality(sales: DataFrame) -> DataFrame:
    """Revenue per month and its ratio to the mean monthly revenue of its year."""
    dated = sales.where(F.col("event_dt").isNotNull())
    agg = dated.groupBy(
        F.year("event_dt").cast("int").alias("year_value"),
        F.quarter("event_dt").cast("int").alias("quarter_value"),
        F.month("event_dt").cast("int").alias("month_value"),
    ).agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
    year = Window.partitionBy("year_value")
    return agg.withColumn(
        "season_index", (F.col("revenue").cast("double") / F.avg(F.col("revenue").cast("double")).over(year))
    )


def brand_comparison(sales: DataFrame) -> DataFrame:
    """Units, revenue, share of revenue, mean discount and products per brand name."""
    agg = sales.groupBy(clean("brand").alias("brand_name")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        revenue().alias("revenue"),
        F.avg("discount").alias("mean_discount"),
        F.count_distinct(F.when(F.col("item_id").isNotNull(), F.struct("feed", "item_id"))).alias("n_products"),
    )
    total = Window.partitionBy()
    return agg.select(
        "brand_name", "units", "revenue",
        (F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(total)).alias("revenue_share"),
        "mean_discount", "n_products",
    )


def province_sales_by_channel(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue per conformed province name and channel."""
    return sales.groupBy(clean("province").alias("province_name"), "channel").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue().alias("revenue"),
    )


def store_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per physical shop (raw name) and month."""
    shop = sales.where((F.col("feed") == "offline") & F.col("shop_name").isNotNull() & F.col("event_dt").isNotNull())
    return shop.groupBy("shop_name", F.date_format("event_dt", "yyyy-MM").alias("month")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue().alias("revenue"),
    )


def employee_monthly_sales(sales: DataFrame) -> DataFrame:
    """Orders, lines and revenue credited to each cashier id per month."""
    shop = sales.where((F.col("feed") == "offline") & F.col("emp_id").isNotNull() & F.col("event_dt").isNotNull())
    return shop.groupBy("emp_id", F.date_format("event_dt", "yyyy-MM").alias("month")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        revenue().alias("revenue"),
    )


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """How many orders have each number of lines, per channel, with the share of orders."""
    baskets = sales.groupBy("channel", "feed", "order_id").agg(F.count(F.lit(1)).cast("int").alias("basket_size"))
    dist = baskets.groupBy("channel", "basket_size").agg(F.count(F.lit(1)).alias("n_orders"))
    per_channel = Window.partitionBy("channel")
    return dist.withColumn(
        "order_share", (F.col("n_orders") / F.sum("n_orders").over(per_channel)).cast("double")
    )


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer of each feed."""
    reference = sales.agg(F.max("event_dt").alias("reference_dt"))
    per_customer = sales.where(F.col("client_id").isNotNull()).groupBy("feed", "client_id").agg(
        F.min("event_dt").alias("first_purchase"),
        F.max("event_dt").alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        revenue().alias("monetary"),
    )
    joined = attach_scalar(per_customer, reference)
    return joined.select(
        "feed", "client_id", "first_purchase", "last_purchase",
        F.datediff("reference_dt", "last_purchase").cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Active, new and returning customers per feed and month.

    Each customer's active months are gathered in one aggregate (a few dozen
    months at most, combined map-side), so the first month is known without a
    second shuffle or a window over lines.
    """
    dated = sales.where(F.col("client_id").isNotNull() & F.col("event_dt").isNotNull())
    months = dated.groupBy("feed", "client_id").agg(
        F.collect_set(F.date_format("event_dt", "yyyy-MM")).alias("months")
    )
    flagged = months.select(
        "feed", F.explode("months").alias("month"), F.array_min("months").alias("first_month")
    )
    return flagged.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new"),
    ).withColumn("returning", F.col("active") - F.col("new"))


def item_price_history(sales: DataFrame) -> DataFrame:
    """Retail and sale price range per item and month."""
    dated = sales.where(F.col("item_id").isNotNull() & F.col("event_dt").isNotNull())
    return dated.groupBy("feed", "item_id", F.date_format("event_dt", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("retail_price").alias("min_retail"),
        F.max("retail_price").alias("max_retail"),
        F.min("sale_price").alias("min_sale"),
        F.max("sale_price").alias("max_sale"),
    )

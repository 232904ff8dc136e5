"""Report and diagnostic jobs over the delivered feed tables.

Each job takes a SparkSession and the folder holding the delivered tables and
returns the report as a lazy DataFrame.  They read the feeds directly, applying
the same line de-duplication and parsing as the warehouse load, so a report can
run before or without a warehouse refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analytics, approx, assortment, baskets, customers_over_time, demand, feed_checks, publication_history, reports
from tillroll.operators.entities import customers_entity
from tillroll.operators.lines import distinct_lines
from tillroll.operators.sales import sale_lines, type_lines
from tillroll.schemas import OFFLINE, ONLINE
from tillroll.sources.tables import read_feed_rows


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_lines(read_feed_rows(spark, tables_dir, ONLINE), read_feed_rows(spark, tables_dir, OFFLINE))


def _lines(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return feed_checks.lines_by_feed(read_feed_rows(spark, tables_dir, ONLINE), read_feed_rows(spark, tables_dir, OFFLINE))


def top_price_and_margin_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_price_and_margin_items(_sales(spark, tables_dir), k)


def most_profitable_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.most_profitable_items(_sales(spark, tables_dir), k)


def category_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_popularity(_sales(spark, tables_dir))


def categories_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.categories_by_weekday(_sales(spark, tables_dir))


def product_price_spread(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.product_price_spread(_sales(spark, tables_dir), k)


def purchases_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    online = read_feed_rows(spark, tables_dir, ONLINE)
    offline = read_feed_rows(spark, tables_dir, OFFLINE)
    sales = sale_lines(online, offline)
    customers = customers_entity(distinct_lines(online, ONLINE), distinct_lines(offline, OFFLINE))
    genders = customers.select(
        F.when(F.col("source_entity") == ONLINE.source_entity, "online").otherwise("offline").alias("feed"),
        F.col("customer_src_id").alias("client_id"),
        "gender",
    )
    return reports.purchases_by_gender(sales, genders)


def channel_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_profitability(_sales(spark, tables_dir))


def sales_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_seasonality(_sales(spark, tables_dir))


def brand_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.brand_comparison(_sales(spark, tables_dir))


def province_sales_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.province_sales_by_channel(_sales(spark, tables_dir))


def store_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    offline = read_feed_rows(spark, tables_dir, OFFLINE)
    from tillroll.operators.sales import type_lines

    return reports.store_monthly_revenue(type_lines(distinct_lines(offline, OFFLINE), OFFLINE))


def employee_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    offline = read_feed_rows(spark, tables_dir, OFFLINE)
    from tillroll.operators.sales import type_lines

    return reports.employee_monthly_sales(type_lines(distinct_lines(offline, OFFLINE), OFFLINE))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.basket_size_distribution(_sales(spark, tables_dir))


def category_pairs_in_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.category_pairs_in_baskets(_sales(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    return baskets.frequent_itemsets(_sales(spark, tables_dir), min_support)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_rfm(_sales(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_segments(_sales(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str, horizon: int = 6) -> DataFrame:
    return analytics.monthly_revenue_forecast(_sales(spark, tables_dir), horizon)


def customer_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_over_time.customer_segment_migration(_sales(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_over_time.customer_cohort_retention(_sales(spark, tables_dir))


def product_abc_classes(spark: SparkSession, tables_dir: str, a_below: float = 0.8, b_below: float = 0.95) -> DataFrame:
    return assortment.product_abc_classes(_sales(spark, tables_dir), a_below, b_below)


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_customers_by_month(_sales(spark, tables_dir))


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_price_history(_sales(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_totals(_sales(spark, tables_dir))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(
        {"online": read_feed_rows(spark, tables_dir, ONLINE), "offline": read_feed_rows(spark, tables_dir, OFFLINE)}
    )


def approx_sale_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_sale_price_quantiles(_sales(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_items(_sales(spark, tables_dir))


def delivery_fee_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_checks.delivery_fee_conflicts(distinct_lines(read_feed_rows(spark, tables_dir, ONLINE), ONLINE))


def corrected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_checks.corrected_lines(_lines(spark, tables_dir))


def late_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_checks.late_sales_by_month(_lines(spark, tables_dir))


def feed_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_checks.feed_file_stats(
        {ONLINE: read_feed_rows(spark, tables_dir, ONLINE), OFFLINE: read_feed_rows(spark, tables_dir, OFFLINE)}
    )


def place_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_checks.place_spelling_variants(
        {ONLINE: read_feed_rows(spark, tables_dir, ONLINE), OFFLINE: read_feed_rows(spark, tables_dir, OFFLINE)}
    )


def customer_email_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_checks.customer_email_changes(distinct_lines(read_feed_rows(spark, tables_dir, ONLINE), ONLINE))


def revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publication_history.revenue_as_reported(_sales(spark, tables_dir))


def shop_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.shop_demand_forecast(type_lines(distinct_lines(read_feed_rows(spark, tables_dir, OFFLINE), OFFLINE), OFFLINE))

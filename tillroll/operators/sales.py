"""Typed sale lines: feed text parsed into the values the sales fact carries.

``sale_lines`` is the common input of the reports.  It applies the same parsing
as the normalised sales load: decimal-comma money rounded half away from zero,
ANSI casts that fail the job on bad text, the line total without the delivery
fee and the discount as a rounded fraction of the retail price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import money
from tillroll.operators.lines import distinct_lines
from tillroll.schemas import OFFLINE, ONLINE, UNKNOWN_SRC_ID, Feed


def total_price(sale: Column, quantity: Column) -> Column:
    """Line value: sale price times quantity, back in the money type."""
    return (sale * quantity).cast("decimal(10,2)")


def discount(retail: Column, sale: Column) -> Column:
    """round((retail - sale) / retail, 2) as a double; 0 when retail is 0 or NULL.

    Negative for a mark-up.  Decimal arithmetic keeps the halves exact
    (200 / 171 gives 0.15).
    """
    frac = F.round((retail - sale) / retail, 2).cast("double")
    return F.when(retail.isNull() | (retail == 0), F.lit(0.0)).otherwise(frac)


def _feed_specific(feed: Feed) -> dict[str, Column]:
    if feed is ONLINE:
        return {
            "store_src_id": F.col("shop_online_address"),
            "delivery_src_id": F.coalesce(F.col("order_id"), F.lit(UNKNOWN_SRC_ID)),
            "emp_id": F.lit(None).cast("string"),
            "delivery_fee": money("delivery_fee"),
            "shop_name": F.lit(None).cast("string"),
        }
    return {
        "store_src_id": F.col("shop_name"),
        "delivery_src_id": F.lit(UNKNOWN_SRC_ID),
        "emp_id": F.col("emp_id"),
        "delivery_fee": F.lit(None).cast("decimal(10,2)"),
        "shop_name": F.col("shop_name"),
    }


def type_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's distinct lines into the common typed layout."""
    specific = _feed_specific(feed)
    retail = money("retail_price")
    sale = money("sale_price")
    quantity = F.col("quantity").cast("int")
    cols = {
        "feed": F.lit(feed.name),
        "channel": F.lit(feed.channel),
        "source_entity": F.lit(feed.source_entity),
        "line_id": F.col("id"),
        "line_key": F.xxhash64(*feed.columns),
        "order_id": F.col("order_id"),
        "order_key": F.col("order_id").cast("bigint"),
        "sales_date": F.col("sales_date"),
        "event_dt": F.col("sales_date").cast("date"),
        "client_id": F.col("client_id"),
        "gender": F.col("gender"),
        "item_id": F.col("item_id"),
        "item_name": F.col("item_name"),
        "brand": F.col("brand"),
        "category_id": F.col("category_id"),
        "category": F.col("category"),
        "subcategory_id": F.col("subcategory_id"),
        "subcategory": F.col("subcategory"),
        "payment_method": F.col("payment_method"),
        "province_id": F.col("province_id"),
        "province": F.col("province"),
        "town_id": F.col("town_id"),
        "town": F.col("town"),
        "district_id": F.col("district_id"),
        "district": F.col("district"),
        **{k: v for k, v in specific.items() if k != "delivery_fee"},
        "retail_price": retail,
        "sale_price": sale,
        "quantity": quantity,
        "delivery_fee": specific["delivery_fee"],
        "total_price": total_price(sale, quantity),
        "discount": discount(retail, sale),
        "refresh_dt": F.col("refresh_dt"),
    }
    return lines.select(*[c.alias(n) for n, c in cols.items()])


def sale_lines(online_rows: DataFrame, offline_rows: DataFrame) -> DataFrame:
    """Distinct, typed sale lines of both feeds, one row per line."""
    return type_lines(distinct_lines(online_rows, ONLINE), ONLINE).unionByName(
        type_lines(distinct_lines(offline_rows, OFFLINE), OFFLINE)
    )

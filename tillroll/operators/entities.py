"""Normalised entities, expressed on natural keys.

Each builder turns the distinct lines of the feeds into one row per natural key
``(source_entity, <entity>_src_id)``.  Identity is per feed: a brand seen in both
feeds is two rows.  When one source id shows several variants, the values of its
earliest line by (refresh_dt, sales_date, id) win, so a later correction never
multiplies an entity and sales are never joined to two rows.

The warehouse load feeds these builders only the lines past the load marks and
keeps rows whose natural key is new; surrogate keys and parent keys are added
there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean, composite_key, nth_word
from tillroll.operators.lines import earliest_variant
from tillroll.schemas import DEFAULT_DATE, NA, OFFLINE, ONLINE, UNKNOWN_SRC_ID, Feed


def _tag(feed: Feed) -> Column:
    return F.lit(feed.source_entity).alias("source_entity")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def categories_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    parts = [
        earliest_variant(
            lines.where(F.col("category_id").isNotNull()),
            [_tag(feed), F.col("category_id").alias("product_category_src_id")],
            {"product_category_name": clean("category")},
        )
        for feed, lines in ((ONLINE, online), (OFFLINE, offline))
    ]
    return _union(parts)


def subcategories_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    parts = [
        earliest_variant(
            lines.where(F.col("subcategory_id").isNotNull()),
            [_tag(feed), composite_key("category_id", "subcategory_id").alias("product_subcategory_src_id")],
            {
                "product_subcategory_name": clean("subcategory"),
                "product_category_src_id": F.coalesce(F.col("category_id"), F.lit(UNKNOWN_SRC_ID)),
            },
        )
        for feed, lines in ((ONLINE, online), (OFFLINE, offline))
    ]
    return _union(parts)


def _raw_text_entity(lines_by_feed, column: str, id_name: str, name_name: str) -> DataFrame:
    """Entities keyed by raw text (brands, payment and delivery methods): name = upper(id)."""
    parts = []
    for feed, lines in lines_by_feed:
        parts.append(
            lines.where(F.col(column).isNotNull())
            .select(_tag(feed), F.col(column).alias(id_name))
            .distinct()
            .withColumn(name_name, F.upper(id_name))
        )
    return _union(parts)


def brands_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    return _raw_text_entity(((ONLINE, online), (OFFLINE, offline)), "brand", "brand_src_id", "brand_name")


def payment_methods_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    return _raw_text_entity(
        ((ONLINE, online), (OFFLINE, offline)), "payment_method", "payment_method_src_id", "payment_name"
    )


def delivery_methods_entity(online: DataFrame) -> DataFrame:
    return _raw_text_entity(((ONLINE, online),), "delivery_method", "delivery_method_src_id", "delivery_method_name")


def products_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    values = {
        "product_name": clean("item_name"),
        "brand_src_id": F.coalesce(F.col("brand"), F.lit(UNKNOWN_SRC_ID)),
        "product_subcategory_src_id": F.when(
            F.col("subcategory_id").isNull(), F.lit(UNKNOWN_SRC_ID)
        ).otherwise(composite_key("category_id", "subcategory_id")),
    }
    return _union([
        earliest_variant(
            lines.where(F.col("item_id").isNotNull()),
            [_tag(feed), F.col("item_id").alias("product_src_id")],
            values,
        )
        for feed, lines in ((ONLINE, online), (OFFLINE, offline))
    ])


def customers_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Customers per feed.  In-store names are words 1 and 2 of the full name."""
    online_values = {
        "first_name": clean("first_name"),
        "last_name": clean("last_name"),
        "email": clean("email"),
        "phone_number": F.lit(NA),
        "gender": clean("gender"),
        "birthdate_dt": F.coalesce(F.col("client_birthdate").cast("date"), F.lit(DEFAULT_DATE).cast("date")),
    }
    offline_values = {
        "first_name": clean(nth_word("fullname", 1)),
        "last_name": clean(nth_word("fullname", 2)),
        "email": F.lit(NA),
        "phone_number": clean("phone_number"),
        "gender": clean("gender"),
        "birthdate_dt": F.lit(DEFAULT_DATE).cast("date"),
    }
    return _union([
        earliest_variant(
            lines.where(F.col("client_id").isNotNull()),
            [_tag(feed), F.col("client_id").alias("customer_src_id")],
            values,
        )
        for feed, lines, values in ((ONLINE, online, online_values), (OFFLINE, offline, offline_values))
    ])


def online_address_src_id() -> Column:
    return composite_key("province_id", "town_id", "district_id", "delivery_address")


def place_names() -> dict[str, Column]:
    """The place texts of a line; each is unknown on its own, whatever the others are."""
    return {"province_name": clean("province"), "town_name": clean("town"), "district_name": clean("district")}


def addresses_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Delivery addresses (online) and shop addresses (in-store), with their place path."""
    place = place_names() | {"district_src_id": composite_key("province_id", "town_id", "district_id")}
    on = earliest_variant(
        online,
        [_tag(ONLINE), online_address_src_id().alias("address_src_id")],
        {"address": clean("delivery_address"), **place},
    )
    off = earliest_variant(
        offline.where(F.col("shop_name").isNotNull()),
        [_tag(OFFLINE), F.col("shop_name").alias("address_src_id")],
        {"address": clean("shop_address"), **place},
    )
    return on.unionByName(off)


def deliveries_entity(online: DataFrame) -> DataFrame:
    """One delivery per online order: its method, delivery address and place as the order's line names them."""
    return earliest_variant(
        online.where(F.col("order_id").isNotNull()),
        [F.col("order_id").alias("delivery_src_id")],
        {
            "delivery_method_src_id": F.coalesce(F.col("delivery_method"), F.lit(UNKNOWN_SRC_ID)),
            "address_src_id": online_address_src_id(),
            "address": clean("delivery_address"),
            **place_names(),
        },
    )


def stores_entity(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Shops keyed by raw shop name; web shops keyed by web address (with no address)."""
    off = earliest_variant(
        offline.where(F.col("shop_name").isNotNull()),
        [_tag(OFFLINE), F.col("shop_name").alias("store_src_id")],
        {
            "store_name": F.upper("shop_name"),
            "email": F.lit(NA),
            "website": F.lit(NA),
            "address_src_id": F.col("shop_name"),
            "address": clean("shop_address"),
            **place_names(),
        },
    )
    on = earliest_variant(
        online.where(F.col("shop_online_address").isNotNull()),
        [_tag(ONLINE), F.col("shop_online_address").alias("store_src_id")],
        {
            "store_name": F.lit(NA),
            "email": clean("shop_email"),
            "website": F.upper("shop_online_address"),
            "address_src_id": F.lit(UNKNOWN_SRC_ID),
            **{name: F.lit(NA) for name in ("address", *place_names())},
        },
    )
    return off.unionByName(on)

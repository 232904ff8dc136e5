"""Feed layouts, labels and placeholder values shared by every layer."""

from __future__ import annotations

from dataclasses import dataclass

# Column layout of the online sales file, in file order (fields bind by position).
ONLINE_COLUMNS = (
    "id", "order_id", "sales_date", "client_id", "first_name", "last_name", "email", "gender",
    "client_birthdate", "item_id", "item_name", "brand", "category_id", "category",
    "subcategory_id", "subcategory", "shop_online_address", "shop_email", "payment_method",
    "delivery_address", "province_id", "province", "town_id", "town", "district_id", "district",
    "delivery_method", "delivery_fee", "retail_price", "quantity", "sale_price",
)

# Column layout of the in-store sales file (and its increments), in file order.
OFFLINE_COLUMNS = (
    "id", "order_id", "sales_date", "client_id", "fullname", "phone_number", "gender",
    "item_id", "item_name", "brand", "category_id", "category", "subcategory_id", "subcategory",
    "shop_name", "shop_address", "province_id", "province", "town_id", "town", "district_id",
    "district", "payment_method", "retail_price", "quantity", "sale_price",
    "emp_id", "emp_first_name", "emp_last_name", "emp_email", "emp_phone_number", "emp_gender",
)

# Placeholders of the warehouse: unknown text, unknown key, default dates.
NA = "n. a."
UNKNOWN_KEY = -1
UNKNOWN_SRC_ID = "-1"
MANUAL = "MANUAL"
DEFAULT_DATE = "1990-01-01"
VIEW_BIRTH_DATE = "1900-01-01"
OPEN_END = "9999-12-31 00:00:00"
NOTHING_CONSUMED = "1900-01-01 00:00:00"

# Lineage labels of the normalised layer, the crosswalks and the star.
GEO_SYSTEM = "BL_CL"
NORMALISED_SYSTEM = "BL_3NF"
SALES_TARGET = "CE_SALES"
SALES_PROCEDURE = "CE_SALES_LOAD"


@dataclass(frozen=True)
class Feed:
    """One sales feed: its layout and the lineage labels it carries."""

    name: str
    columns: tuple[str, ...]
    source_system: str
    source_entity: str

    @property
    def channel(self) -> str:
        return self.name


ONLINE = Feed("online", ONLINE_COLUMNS, "SA_SALES_ONLINE", "SRC_SALES_ONLINE")
OFFLINE = Feed("offline", OFFLINE_COLUMNS, "SA_SALES_OFFLINE", "SRC_SALES_OFFLINE")
FEEDS = (ONLINE, OFFLINE)


def feed_by_entity(source_entity: str) -> Feed:
    for feed in FEEDS:
        if feed.source_entity == source_entity:
            return feed
    raise KeyError(source_entity)

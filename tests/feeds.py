"""Builders of small feed tables for tests.  All names, places and values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import ONLINE, Feed

ONLINE_BASE = {
    "id": "1", "order_id": "100", "sales_date": "2024-01-05", "client_id": "c1", "first_name": "Ann",
    "last_name": "Lee", "email": "ann@shop.test", "gender": "f", "client_birthdate": "1980-02-03",
    "item_id": "i1", "item_name": "Tea 100 g", "brand": "Acme", "category_id": "C1", "category": "Drinks",
    "subcategory_id": "1", "subcategory": "Tea", "shop_online_address": "www.shop.test",
    "shop_email": "orders@shop.test", "payment_method": "card", "delivery_address": "1 Main Street",
    "province_id": "1", "province": "North", "town_id": "10", "town": "Oakton", "district_id": "3",
    "district": "Centre", "delivery_method": "courier", "delivery_fee": "4,99", "retail_price": "200,00",
    "quantity": "2", "sale_price": "171,00",
}

OFFLINE_BASE = {
    "id": "9", "order_id": "900", "sales_date": "2024-01-06", "client_id": "k1", "fullname": "Bo Stone",
    "phone_number": "+00 1", "gender": "M", "item_id": "i1", "item_name": "Tea 100 g", "brand": "Acme",
    "category_id": "C1", "category": "Drinks", "subcategory_id": "1", "subcategory": "Tea",
    "shop_name": "Shop One", "shop_address": "2 High Street", "province_id": "7", "province": "NORTH",
    "town_id": "70", "town": "oakton", "district_id": "1", "district": "centre", "payment_method": "cash",
    "retail_price": "10,00", "quantity": "1", "sale_price": "12,00", "emp_id": "e1", "emp_first_name": "Cy",
    "emp_last_name": "Dale", "emp_email": "cy@staff.test", "emp_phone_number": "+00 9", "emp_gender": "m",
}


def feed_rows(spark: SparkSession, feed: Feed, rows: list[dict], file_name: str, arrived_at: str) -> DataFrame:
    base = ONLINE_BASE if feed is ONLINE else OFFLINE_BASE
    data = []
    for r in rows:
        full = {**base, **r}
        data.append(tuple(full[c] for c in feed.columns) + (file_name, datetime.fromisoformat(arrived_at)))
    ddl = ", ".join(f"{c} string" for c in feed.columns) + ", file_name string, arrived_at timestamp_ntz"
    return spark.createDataFrame(data, ddl)


def union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

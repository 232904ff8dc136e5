"""Layouts of the warehouse tables (staging, crosswalks, normalised layer, star, load metadata)."""

from __future__ import annotations

from dataclasses import replace

from tillroll.operators.conform import DISTRICT, PROVINCE, TOWN, crosswalk_ddl
from tillroll.operators.quality import KEYS
from tillroll.operators.scd import HISTORY_DDL
from tillroll.plans.storage import TableSpec
from tillroll.schemas import OFFLINE_COLUMNS, ONLINE_COLUMNS

LINEAGE_3NF = "source_system string, source_entity string, insert_dt date, update_dt date"
LINEAGE_STAR = "source_system string, source_entity string, insert_dt timestamp_ntz, update_dt timestamp_ntz"


def _strings(cols) -> str:
    return ", ".join(f"{c} string" for c in cols)


_CORRECTED_SALE = (
    "channel string, line_id string, order_id bigint, event_dt date, customer string, product string, payment string, store string, "
    "delivery string, employee string, quantity int, sale_price decimal(10,2), total_price decimal(10,2), discount double, "
    "refresh_dt timestamp_ntz, n_replaced bigint"
)

TABLES: dict[str, TableSpec] = {
    "src_sales_online": TableSpec(f"{_strings(ONLINE_COLUMNS)}, refresh_dt timestamp_ntz", ("sale_month",)),
    "src_sales_offline": TableSpec(f"{_strings(OFFLINE_COLUMNS)}, refresh_dt timestamp_ntz", ("sale_month",)),
    # Which files delivered which line; k1 and k2 stand for the line.
    "src_files_online": TableSpec("file_name string, k1 bigint, k2 bigint, arrived_at timestamp_ntz"),
    "src_files_offline": TableSpec("file_name string, k1 bigint, k2 bigint, arrived_at timestamp_ntz"),
    "t_map_provinces": TableSpec(crosswalk_ddl(PROVINCE)),
    "t_map_towns": TableSpec(crosswalk_ddl(TOWN)),
    "t_map_districts": TableSpec(crosswalk_ddl(DISTRICT)),
    "ce_provinces": TableSpec(f"province_id bigint, province_name string, province_src_id string, {LINEAGE_3NF}"),
    "ce_towns": TableSpec(
        f"town_id bigint, province_id bigint, town_name string, town_src_id string, province_name string, {LINEAGE_3NF}"
    ),
    "ce_districts": TableSpec(
        "district_id bigint, town_id bigint, district_name string, district_src_id string, "
        f"province_name string, town_name string, {LINEAGE_3NF}"
    ),
    "ce_addresses": TableSpec(
        "address_id bigint, address string, district_id bigint, address_src_id string, "
        f"province_name string, town_name string, district_name string, {LINEAGE_3NF}"
    ),
    "ce_product_categories": TableSpec(
        f"product_category_id bigint, product_category_name string, product_category_src_id string, {LINEAGE_3NF}"
    ),
    "ce_product_subcategories": TableSpec(
        "product_subcategory_id bigint, product_category_id bigint, product_subcategory_name string, "
        f"product_subcategory_src_id string, {LINEAGE_3NF}"
    ),
    "ce_brands": TableSpec(f"brand_id bigint, brand_name string, brand_src_id string, {LINEAGE_3NF}"),
    "ce_products": TableSpec(
        "product_id bigint, brand_id bigint, product_subcategory_id bigint, product_name string, "
        f"product_src_id string, {LINEAGE_3NF}"
    ),
    "ce_customers": TableSpec(
        "customer_id bigint, first_name string, last_name string, email string, phone_number string, "
        f"gender string, birthdate_dt date, customer_src_id string, {LINEAGE_3NF}"
    ),
    "ce_payment_methods": TableSpec(
        f"payment_method_id bigint, payment_name string, payment_method_src_id string, {LINEAGE_3NF}"
    ),
    "ce_delivery_methods": TableSpec(
        f"delivery_method_id bigint, delivery_method_name string, delivery_method_src_id string, {LINEAGE_3NF}"
    ),
    "ce_deliveries": TableSpec(
        "delivery_id bigint, delivery_method_id bigint, address_id bigint, address string, district_name string, "
        f"town_name string, province_name string, delivery_src_id string, {LINEAGE_3NF}"
    ),
    "ce_stores": TableSpec(
        "store_id bigint, address_id bigint, address string, district_name string, town_name string, "
        "province_name string, store_name string, email string, website string, "
        f"store_src_id string, {LINEAGE_3NF}"
    ),
    "ce_employees_scd": TableSpec(HISTORY_DDL, snapshot=True),
    "ce_sales": TableSpec(
        "sale_id bigint, order_id bigint, customer_id bigint, payment_method_id bigint, delivery_id bigint, "
        "store_id bigint, product_id bigint, employee_id bigint, event_dt date, delivery_fee decimal(10,2), "
        "retail_price decimal(10,2), quantity int, sale_price decimal(10,2), sale_src_id string, "
        f"line_key bigint, {LINEAGE_3NF}"
    ),
    "dim_customers": TableSpec(
        "customer_surr_id bigint, first_name string, last_name string, email string, phone_number string, "
        f"gender string, birthdate_dt date, customer_src_id string, {LINEAGE_STAR}"
    ),
    "dim_payments": TableSpec(f"payment_surr_id bigint, payment_name string, payment_src_id string, {LINEAGE_STAR}"),
    "dim_products": TableSpec(
        "product_surr_id bigint, brand_id bigint, brand_name string, product_subcategory_id bigint, "
        "product_subcategory_name string, product_category_id bigint, product_category_name string, "
        f"product_name string, product_src_id string, {LINEAGE_STAR}"
    ),
    "dim_stores": TableSpec(
        "store_surr_id bigint, address_id bigint, address string, district_id bigint, district_name string, "
        "town_id bigint, town_name string, province_id bigint, province_name string, store_name string, "
        f"email string, website string, store_src_id string, {LINEAGE_STAR}"
    ),
    "dim_deliveries": TableSpec(
        "delivery_surr_id bigint, delivery_method_id bigint, delivery_method_name string, address_id bigint, "
        "address string, district_id bigint, district_name string, town_id bigint, town_name string, "
        f"province_id bigint, province_name string, delivery_src_id string, {LINEAGE_STAR}"
    ),
    "dim_employees_scd": TableSpec(
        "employee_surr_id bigint, first_name string, last_name string, email string, phone_number string, "
        "gender string, start_dt timestamp_ntz, end_dt timestamp_ntz, is_active boolean, "
        f"employee_src_id string, {LINEAGE_STAR}",
        snapshot=True,
    ),
    "dim_time_day": TableSpec(
        "date_id date, day_of_year_number int, day_of_month_number int, day_of_week_number int, "
        "day_name string, weekend_flag boolean, week_of_year_number int, month_value int, month_name string, "
        "year_month string, quarter_value int, year_quarter string, year_value int"
    ),
    "fct_sales_dd": TableSpec(
        "sale_surr_id bigint, order_id bigint, event_dt date, customer_id bigint, payment_method_id bigint, "
        "delivery_id bigint, store_id bigint, product_id bigint, employee_id bigint, delivery_fee decimal(10,2), "
        "retail_price decimal(10,2), quantity int, sale_price decimal(10,2), fct_total_price decimal(10,2), "
        f"fct_discount double, channel string, sale_src_id string, {LINEAGE_STAR}",
        ("month",),
    ),
    "fct_sales_corrected": TableSpec(_CORRECTED_SALE, ("sale_month",)),
    "fct_sales_replaced": TableSpec(_CORRECTED_SALE, ("sale_month",)),
    "star_sales_cube": TableSpec(
        "channel string, store string, year_month string, payment_name string, n_lines bigint, n_orders bigint, "
        "n_customers bigint, units bigint, revenue decimal(20,2)"
    ),
    "mta_published_months": TableSpec("sale_month string"),
    "mta_incremental_load": TableSpec(
        "source_table_name string, target_table_name string, procedure_name string, latest_load_ts timestamp_ntz"
    ),
    "mta_logs": TableSpec(
        "log_date timestamp_ntz, procedure_name string, n_records bigint, log_message string, step_no int, "
        "started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    "mta_missing_data_test": TableSpec("table_name string, n_loaded bigint, n_rows bigint"),
    "mta_unique_data_test": TableSpec("table_name string, n_rows bigint, duplicate_values string"),
    "mta_test_status": TableSpec("test_name string, failures bigint, test_status string"),
}

# What tells rows apart where a delivery can be taken back.
_ROW_KEYS = {
    "src_sales_online": ONLINE_COLUMNS, "src_sales_offline": OFFLINE_COLUMNS,
    "src_files_online": ("file_name",), "src_files_offline": ("file_name",),
    **{f"t_map_{level.name}s": ("source_entity", level.src_id, *level.match) for level in (PROVINCE, TOWN, DISTRICT)},
    "dim_time_day": ("date_id",), **{table: (key,) for table, key in KEYS.items() if not TABLES[table].snapshot},
}
TABLES |= {table: replace(TABLES[table], key=tuple(key)) for table, key in _ROW_KEYS.items()}

# The 28 tables a load writes, in load order.
LOADED_TABLES = (
    "src_sales_online", "src_sales_offline",
    "t_map_provinces", "t_map_towns", "t_map_districts",
    "ce_provinces", "ce_towns", "ce_districts", "ce_addresses",
    "ce_product_categories", "ce_product_subcategories", "ce_brands", "ce_products",
    "ce_customers", "ce_payment_methods", "ce_delivery_methods", "ce_deliveries", "ce_stores",
    "ce_employees_scd", "ce_sales",
    "dim_deliveries", "dim_products", "dim_customers", "dim_employees_scd", "dim_payments", "dim_stores",
    "dim_time_day", "fct_sales_dd",
)

import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.plans import views
from tillroll.plans.tables import LOADED_TABLES
from tillroll.plans.warehouse import WAVES, LoadInterrupted, load_warehouse, open_warehouse
from tillroll.schemas import OFFLINE, ONLINE
from tillroll.session import work_folder
from tests.feeds import feed_rows, union

# Made-up feed rows with the awkward cases: an exact repeat, a resend in a later
# file, a corrected resend, a NULL brand, case variants of places and a late line.
ONLINE_FILES = [
    ("on_1.csv", "2024-02-01 10:00:00", [{"id": "1"}, {"id": "1"}, {"id": "2", "order_id": "101", "brand": None}]),
    ("on_2.csv", "2024-03-01 10:00:00", [{"id": "1"}, {"id": "3", "order_id": "102", "sales_date": "2024-01-20",
                                         "province": "north"},
                                        {"id": "2", "order_id": "101", "brand": None, "sale_price": "150,00"}]),
]
OFFLINE_FILES = [
    ("off_1.csv", "2024-02-02 10:00:00", [{"id": "9"}, {"id": "10", "shop_name": "SHOP ONE", "fullname": None}]),
    ("off_2.csv", "2024-03-02 10:00:00", [{"id": "11", "emp_email": "new@staff.test", "sales_date": "2024-02-11"}]),
]


def _rows(spark, feed, files):
    return union([feed_rows(spark, feed, rows, name, ts) for name, ts, rows in files])


@pytest.fixture(scope="module")
def feeds(spark):
    return _rows(spark, ONLINE, ONLINE_FILES), _rows(spark, OFFLINE, OFFLINE_FILES)


def _counts(wh, upto):
    return {t: wh.as_of(t, upto).count() for t in LOADED_TABLES}


def test_incremental_rerun_and_fact(spark, feeds):
    on, off = feeds
    wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    cut = F.col("arrived_at") < F.lit("2024-02-15").cast("timestamp_ntz")
    r1 = load_warehouse(wh, on.where(cut), off.where(cut), "2024-02-15 00:00:00")
    r2 = load_warehouse(wh, on, off, "2024-03-15 00:00:00")
    r3 = load_warehouse(wh, on, off, "2024-03-16 00:00:00")
    assert (r1.batch, r2.batch, r3.batch) == (1, 2, 3)
    assert all(n == 0 for t, n in r3.rows.items() if t != "mta_incremental_load")
    assert _counts(wh, 2) == _counts(wh, 3)

    fact = views.fact_lines(wh, wh.current("fct_sales_dd")).collect()
    # 3 distinct online lines (1, 2, 3) plus the corrected resend of 2; 3 in-store lines.
    assert sorted(r.line_id for r in fact) == ["1", "10", "11", "2", "2", "3", "9"]
    late = [r for r in fact if r.line_id == "3"][0]
    assert str(late.event_dt) == "2024-01-20"
    line1 = [r for r in fact if r.line_id == "1"][0]
    assert str(line1.total_price) == "342.00" and line1.discount == 0.15
    nulls = [r for r in fact if r.line_id == "2"]
    assert {str(r.sale_price) for r in nulls} == {"171.00", "150.00"}

    assert wh.current("dim_products").where(F.col("product_surr_id") != -1).count() == 2
    assert wh.current("dim_customers").where(F.col("customer_surr_id") != -1).count() == 2
    assert {r.customer_src_id for r in fact} == {"c1", "k1"}
    products = views.products(wh).collect()
    assert len(products) == 2  # one item per feed: identity is per feed
    provinces = views.provinces(wh).where(F.col("province_id") != -1).collect()
    assert [r.province_name for r in provinces] == ["NORTH"]
    history = wh.current("ce_employees_scd").where(F.col("employee_id") != -1).collect()
    assert sorted(r.is_active for r in history) == [False, True]
    from tillroll.operators.marks import current_load_marks

    marks = {r.source_table_name: r.latest_load_ts for r in current_load_marks(wh.current("mta_incremental_load")).collect()}
    assert str(marks["SRC_SALES_ONLINE"]) == "2024-03-01 10:00:00"


def test_late_files_and_undated_lines_load_once(spark, feeds):
    on, off = feeds
    wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    undated = _rows(spark, ONLINE, [("on_3.csv", "2024-03-03 10:00:00", [{"id": "7", "sales_date": None}, {"id": "8", "sales_date": None}])])
    load_warehouse(wh, on.unionByName(undated), off, "2024-03-15 00:00:00")
    # A file that arrived before everything consumed so far, but was not there then.
    late = _rows(spark, ONLINE, [("on_0.csv", "2024-01-31 10:00:00", [{"id": "77", "sales_date": "2024-01-02"}])])
    result = load_warehouse(wh, on.unionByName(undated).unionByName(late), off, "2024-03-16 00:00:00")
    assert result.rows["src_sales_online"] == 1
    assert views.fact_lines(wh, wh.current("fct_sales_dd")).where("line_id = '77'").count() == 1


def test_places_keep_the_names_that_their_line_has(spark, feeds):
    wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    partly = {"district": None, "district_id": None, "town": "Lowford", "province": "North"}
    on = _rows(spark, ONLINE, [("on_1.csv", "2024-02-01 10:00:00", [{"id": "1", "order_id": "200", **partly}])])
    off = _rows(spark, OFFLINE, [("off_1.csv", "2024-02-02 10:00:00", [{"id": "9", "shop_name": "Till 9", **partly}])])
    with pytest.raises(LoadInterrupted):
        load_warehouse(wh, on, off, "2024-02-15 00:00:00", stop_after="dim_deliveries")
    assert wh.current("dim_stores").isEmpty()
    load_warehouse(wh, on, off, "2024-02-15 00:00:00")
    names = ["district_name", "town_name", "province_name"]
    delivery = wh.current("dim_deliveries").where("delivery_surr_id <> -1").select(*names).collect()
    assert [tuple(r) for r in delivery] == [("n. a.", "LOWFORD", "NORTH")]
    stores = wh.current("dim_stores").where("store_surr_id <> -1").select("store_name", *names).collect()
    assert {tuple(r) for r in stores} == {("TILL 9", "n. a.", "LOWFORD", "NORTH"), ("n. a.", "n. a.", "n. a.", "n. a.")}


def test_retry_with_other_files_keeps_lines_and_log(spark, feeds):
    on, off = feeds
    wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    with pytest.raises(LoadInterrupted):
        load_warehouse(wh, on.where("file_name = 'on_1.csv'"), off, "2024-03-15 00:00:00", stop_after="src_sales_online")
    load_warehouse(wh, on.where("file_name = 'on_2.csv'"), off, "2024-03-15 00:00:00")
    assert wh.current("src_sales_online").count() == 4


def test_stop_after_each_wave_then_retry_matches_clean(spark, feeds):
    on, off = feeds
    clean = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    load_warehouse(clean, on, off, "2024-03-15 00:00:00")
    want = {t: clean.current(t).count() for t in LOADED_TABLES}
    for wave in (WAVES[0], WAVES[6], WAVES[-2]):
        wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
        with pytest.raises(LoadInterrupted):
            load_warehouse(wh, on, off, "2024-03-15 00:00:00", stop_after=wave[0])
        assert wh.current("mta_incremental_load").count() == 0
        result = load_warehouse(wh, on, off, "2024-03-15 00:00:00")
        assert result.batch == 1
        assert {t: wh.current(t).count() for t in LOADED_TABLES} == want
        got = views.fact_lines(wh, wh.current("fct_sales_dd"))
        ref = views.fact_lines(clean, clean.current("fct_sales_dd"))
        assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_quality_checks_pass_clean_and_fail_damaged(spark, feeds):
    from tillroll.operators import quality

    on, off = feeds
    wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    load_warehouse(wh, on, off, "2024-03-15 00:00:00")
    tables = {t: wh.current(t) for t in LOADED_TABLES}
    staged = (wh.current("src_sales_online"), wh.current("src_sales_offline"))
    missing = quality.check_missing_rows(*staged, tables)
    assert {r.table_name: r.n_rows for r in missing.collect()} == {t: 0 for t in quality.MISSING_TABLES}
    dups = {r.table_name: r for r in quality.check_duplicate_keys(quality.duplicate_key_detail(tables)).collect()}
    assert dups["fct_sales_dd"].duplicate_values == "NO DUPLICATES"
    assert dups["ce_sales"].n_rows == 1 and dups["ce_sales"].duplicate_values == "{2}"
    assert all(r.n_orphans == 0 for r in quality.check_foreign_keys(tables).collect())
    # Damage: one table a row short, another a row over; the differences must not cancel.
    damaged = dict(tables)
    damaged["ce_brands"] = tables["ce_brands"].where(F.col("brand_id") != 1)
    damaged["ce_payment_methods"] = tables["ce_payment_methods"].unionByName(
        tables["ce_payment_methods"].where(F.col("payment_method_id") == 1).withColumn("payment_method_id", F.lit(99).cast("bigint")))
    summary = quality.check_summary(quality.check_missing_rows(*staged, damaged), quality.check_duplicate_keys(quality.duplicate_key_detail(damaged)))
    status = {r.test_name: (r.failures, r.test_status) for r in summary.collect()}
    assert status["mta_missing_data_test"] == (2, "TEST FAILED")
    assert status["mta_unique_data_test"][1] == "TEST FAILED"


def test_reports_from_staging_equal_reports_from_feeds(spark, feeds):
    from tillroll.operators import reports
    from tillroll.operators.sales import sale_lines

    on, off = feeds
    wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    load_warehouse(wh, on, off, "2024-03-15 00:00:00")
    a = reports.channel_profitability(views.staged_sale_lines(wh))
    b = reports.channel_profitability(sale_lines(on, off))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

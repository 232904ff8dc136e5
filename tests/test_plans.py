"""Plan properties: reports stay in the JVM, and month filters prune fact partitions."""

import contextlib
import io
import re
import uuid

import pytest
from pyspark.sql import functions as F

from tillroll.plans import report_jobs
from tillroll.plans.warehouse import load_warehouse, open_warehouse
from tillroll.schemas import OFFLINE, ONLINE
from tillroll.session import work_folder
from tillroll.sources.tables import read_feed_rows

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = [
    "channel_profitability", "brand_comparison", "category_popularity", "categories_by_weekday",
    "sales_seasonality", "product_price_spread", "purchases_by_gender", "order_totals", "customer_rfm",
    "category_pairs_in_baskets", "approx_top_items", "feed_file_stats", "place_spelling_variants",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_report_plans_have_no_python_operators(spark, small, name):
    plan = _plan(getattr(report_jobs, name)(spark, small))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_month_filter_prunes_fact_partitions(spark, small):
    wh = open_warehouse(spark, work_folder(spark, f"test-{uuid.uuid4().hex[:6]}"))
    load_warehouse(wh, read_feed_rows(spark, small, ONLINE), read_feed_rows(spark, small, OFFLINE), "2025-03-01 00:00:00")
    fact = wh.read_all("fct_sales_dd").where(F.col("month") == "2024_01")
    plan = _plan(fact)
    assert re.search(r"PartitionFilters: \[isnotnull\(month#\d+\), \(month#\d+ = 2024_01\)\]", plan)
    months = {r.month for r in fact.select("month").distinct().collect()}
    assert months == {"2024_01"}

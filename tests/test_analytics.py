"""Queries without reference SQL, checked against brute force or their stated error bounds."""

import math
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.operators import analytics
from tillroll.plans import report_jobs


def test_frequent_itemsets_match_brute_force(spark, small):
    sales = report_jobs._sales(spark, small)
    baskets = sales.groupBy("feed", "order_id").agg(F.collect_set("item_id").alias("items")).collect()
    n_orders = len(baskets)
    counts = Counter()
    for b in baskets:
        items = sorted(set(b["items"]))
        for size in (1, 2, 3):
            counts.update(combinations(items, size))
    threshold = 0.002 * n_orders
    want = {k: v for k, v in counts.items() if v >= threshold}
    got = {tuple(r["items"]): r["n_orders"] for r in report_jobs.frequent_itemsets(spark, small).collect()}
    assert got == want
    row = report_jobs.frequent_itemsets(spark, small).first()
    assert math.isclose(row["support"], row["n_orders"] / n_orders)


def test_approx_distinct_customers_within_five_percent(spark, small):
    got = {(r.feed, r.month): r.approx_customers
           for r in report_jobs.approx_distinct_customers_by_month(spark, small).collect()}
    rows = report_jobs._lines(spark, small)
    exact = {}
    for feed, lines in rows.items():
        dated = lines.where(F.col("client_id").isNotNull() & F.col("sales_date").isNotNull())
        for r in dated.groupBy(F.date_format(F.col("sales_date").cast("date"), "yyyy-MM").alias("m")).agg(
                F.count_distinct("client_id").alias("n")).collect():
            exact[(feed, r.m)] = r.n
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_price_quantiles_within_rank_bound(spark, small):
    sales = report_jobs._sales(spark, small).where(F.col("sale_price").isNotNull())
    prices = {}
    for r in sales.select(F.coalesce(F.upper("category"), F.lit("n. a.")).alias("c"), "sale_price").collect():
        prices.setdefault(r.c, []).append(float(r.sale_price))
    for r in report_jobs.approx_sale_price_quantiles(spark, small).collect():
        values = sorted(prices[r.category_name])
        n = len(values)
        assert r.n_prices == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_segments_cover_every_customer_once(spark, small):
    segments = report_jobs.customer_segments(spark, small).collect()
    rfm = report_jobs.customer_rfm(spark, small)
    per_feed = {r.feed: r["count"] for r in rfm.groupBy("feed").count().collect()}
    for feed, n in per_feed.items():
        rows = [s for s in segments if s.feed == feed]
        assert sum(s.n_customers for s in rows) == n
        assert math.isclose(sum(s.revenue_share for s in rows), 1.0, rel_tol=1e-9)


def test_forecast_extends_each_channel(spark, small):
    fc = report_jobs.monthly_revenue_forecast(spark, small).collect()
    for channel in ("online", "offline"):
        rows = [r for r in fc if r.channel == channel]
        history = [r for r in rows if not r.is_forecast]
        ahead = [r for r in rows if r.is_forecast]
        assert len(ahead) == 6 and min(r.month for r in ahead) > max(r.month for r in history)
        assert all(r.fitted is not None and r.fitted == r.fitted for r in ahead)


def test_unfinished_month_leaves_the_forecast_alone(spark):
    days = [(2023 + m // 12, m % 12 + 1, d) for m in range(24) for d in (1, 28)]
    whole = [("online", f"{y}-{m:02d}-{d:02d}", 50.0) for y, m, d in days]
    whole.append(("online", "2024-12-31", 0.0))
    begun = [*whole, ("online", "2025-01-03", 1.0)]

    def ahead(rows):
        sales = spark.createDataFrame(rows, "channel string, day string, total_price double")
        found = analytics.monthly_revenue_forecast(sales.withColumn("event_dt", F.to_date("day"))).where("is_forecast").collect()
        return {r.month: r.fitted for r in found}

    before, after = ahead(whole), ahead(begun)
    assert min(before) == "2025-01" and min(after) == "2025-02"
    assert all(abs(fitted - 100) < 1e-6 for fitted in [*before.values(), *after.values()])

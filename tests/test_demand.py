"""Demand per shop and product: held-out units, no look ahead, and a smaller error than the plain yearly mean."""

import datetime

import duckdb

from tillroll.operators.demand import shop_demand_forecast
from tillroll.plans import report_jobs

SCHEMA = "shop_name string, item_id string, event_dt date, quantity int"
LAST = datetime.date(2024, 12, 31)


def _forecast(spark, rows):
    days_ago = [(shop, item, None if ago is None else LAST - datetime.timedelta(ago), n) for shop, item, ago, n in rows]
    return {(r.store, r.item_id): r for r in shop_demand_forecast(spark.createDataFrame(days_ago, SCHEMA)).collect()}


def test_held_out_units_are_counted_but_not_used(spark):
    past = [("Centre", item, ago, 1 + ago % 3) for item in "ab" for ago in range(28, 700, 9)] + [("north", "a", 900, 4), ("North", "b", 30, None)]
    odd = [(None, "a", 3, 9), ("Centre", None, 3, 9), ("Centre", "a", None, 9)]
    found = _forecast(spark, past + odd + [("centre", "a", 0, 2), ("CENTRE", "a", 27, 3), ("North", "a", 5, None), ("North", "new", 1, 7)])
    assert {k: r.actual_units for k, r in found.items()} == {("CENTRE", "a"): 5, ("CENTRE", "b"): 0, ("NORTH", "a"): 0, ("NORTH", "b"): 0}
    other = _forecast(spark, past + [("centre", "a", 0, 500), ("North", "b", 5, 90)])
    for key, row in found.items():
        assert row.forecast_units >= 0 and row.next_units >= 0
        assert abs(row.forecast_units - other[key].forecast_units) < 1e-9
    assert other["CENTRE", "a"].next_units > found["CENTRE", "a"].next_units


def test_little_or_no_history(spark):
    assert _forecast(spark, []) == {}
    assert _forecast(spark, [("Centre", "a", 0, 1)]) == {}
    row = _forecast(spark, [("Centre", "a", 0, 1), ("Centre", "a", 28, 13)])["CENTRE", "a"]
    assert (row.actual_units, row.forecast_units) == (1, 1.0)


PLAIN_FORECAST = """
WITH lines AS (SELECT DISTINCT * EXCLUDE (file_name, arrived_at) FROM read_parquet('{path}')),
sold AS (SELECT upper(shop_name) AS store, item_id, CAST(quantity AS INTEGER) AS units,
                date_diff('day', CAST(sales_date AS DATE), (SELECT max(CAST(sales_date AS DATE)) FROM lines WHERE shop_name IS NOT NULL AND item_id IS NOT NULL)) AS ago
         FROM lines WHERE shop_name IS NOT NULL AND item_id IS NOT NULL AND sales_date IS NOT NULL)
SELECT store, item_id, coalesce(sum(units) FILTER (ago < 28), 0) AS actual, coalesce(sum(units) FILTER (ago BETWEEN 28 AND 391), 0) / 13 AS plain
FROM sold GROUP BY ALL HAVING max(ago) >= 28
"""


def test_error_is_below_the_yearly_mean(spark, data_dir):
    plain = {(s, i): (a, p) for s, i, a, p in duckdb.sql(PLAIN_FORECAST.format(path=f"{data_dir}/sf0.01/offline_feed.parquet")).fetchall()}
    found = report_jobs.shop_demand_forecast(spark, f"{data_dir}/sf0.01").collect()
    assert {(r.store, r.item_id): r.actual_units for r in found} == {key: actual for key, (actual, _) in plain.items()}
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in found)
    assert error < 0.95 * sum((p - a) ** 2 for a, p in plain.values())

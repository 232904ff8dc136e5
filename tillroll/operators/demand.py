"""Units that each shop will sell of each product in the next four weeks.

Most products sell a few units a year in one shop, so a product's own past there says little.  The forecast weighs two views of
the last 52 weeks: what the shop sold of the product, and what it would have sold had the product done there as well as in
all shops together.  The two weights are least-squares fits over earlier four-week periods, each forecast from what was known
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import attach_scalar

PERIOD_DAYS = 28
#: Periods that a forecast looks back on, and earlier periods whose outcome fits its weights.
LOOK_BACK, FITTED = 13, 6
PAIR = ["store", "item_id"]


def _units_by_period(sales: DataFrame) -> DataFrame:
    """``store, item_id, period, units``; period 0 is the last four weeks, 1 the four before, and so on."""
    known = sales.where("shop_name is not null and item_id is not null and event_dt is not null").select(
        F.upper("shop_name").alias("store"), "item_id", "event_dt", "quantity")
    dated = attach_scalar(known, known.agg(F.max("event_dt").alias("_last")))
    period = F.floor(F.datediff("_last", "event_dt") / PERIOD_DAYS).cast("int").alias("period")
    return dated.groupBy(*PAIR, period).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def _views(units: DataFrame) -> DataFrame:
    """Per shop, product and number of latest periods left out (``ahead``): both views of the year before, and ``sold``.

    ``sold`` counts the units of the latest period left out, which the views do not know.
    """
    most = F.lit(FITTED + 1)
    seen = F.transform(
        F.sequence(F.greatest(F.col("period") - (LOOK_BACK - 1), F.lit(0)), F.least("period", most)),
        lambda ahead: F.struct(ahead.alias("ahead"), F.col("units").alias("year"), F.lit(0).cast("long").alias("sold")))
    outcome = F.array(F.struct((F.col("period") + 1).alias("ahead"), F.lit(0).cast("long").alias("year"), F.col("units").alias("sold")))
    recent = units.where(F.col("period") <= FITTED + LOOK_BACK)
    parts = recent.select(*PAIR, F.inline(F.concat(F.when(F.col("period") - (LOOK_BACK - 1) <= most, seen).otherwise(F.array()), outcome)))
    sums = parts.where(F.col("ahead") <= most).groupBy(*PAIR, "ahead").agg(F.sum("year").alias("year"), F.sum("sold").alias("sold"))
    pairs = units.groupBy(*PAIR).agg(F.max("period").alias("oldest"))
    grid = pairs.select(*PAIR, F.explode(F.sequence(F.lit(0), F.least("oldest", most))).alias("ahead"))
    none = F.lit(0)
    filled = grid.join(sums, [*PAIR, "ahead"], "left").select(
        *PAIR, "ahead", F.coalesce("year", none).alias("year"), F.coalesce("sold", none).alias("sold"))
    totals = lambda name, *keys: filled.groupBy(*keys, "ahead").agg(F.sum("year").alias(name))
    joined = filled.join(totals("of_item", "item_id"), ["item_id", "ahead"]).join(totals("of_store", "store"), ["store", "ahead"]).join(
        F.broadcast(totals("of_all")), "ahead")  # one row per period
    share = F.try_divide(F.col("of_item").cast("double") * F.col("of_store"), F.col("of_all") * LOOK_BACK)
    return joined.select(*PAIR, "ahead", "sold", (F.col("year") / LOOK_BACK).alias("own"), F.coalesce(share, F.lit(0.0)).alias("shared"))


def _weights(views: DataFrame, ahead: int) -> DataFrame:
    """One row with the weights of both views, fitted on periods before the latest ``ahead`` ones; without any, the own past counts."""
    product = lambda a, b: F.sum(F.col(a) * F.col(b))
    sums = views.where(F.col("ahead").between(ahead + 1, ahead + FITTED)).agg(
        product("own", "own").alias("oo"), product("own", "shared").alias("os"), product("shared", "shared").alias("ss"),
        product("own", "sold").alias("ot"), product("shared", "sold").alias("st"))
    size = F.expr("oo * ss - os * os")
    solved = F.coalesce(size > 1e-9 * F.col("oo") * F.col("ss"), F.lit(False))
    return sums.select(
        F.when(solved, F.try_divide(F.expr("ot * ss - st * os"), size)).otherwise(1.0).alias(f"own_{ahead}"),
        F.when(solved, F.try_divide(F.expr("st * oo - ot * os"), size)).otherwise(0.0).alias(f"shared_{ahead}"))


def shop_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units sold in the last four weeks, their forecast from earlier sales alone, and the forecast for the next four weeks.

    ``sales`` are typed lines (shop_name, item_id, event_dt, quantity); those without a shop, product or date do not count.
    There is a row for every product that a shop sold before the last four weeks.
    """
    views = _views(_units_by_period(sales))
    weighted = attach_scalar(attach_scalar(views.where("ahead <= 1"), _weights(views, 0)), _weights(views, 1))

    def forecast(ahead: int) -> Column:
        value = F.greatest(F.col("own") * F.col(f"own_{ahead}") + F.col("shared") * F.col(f"shared_{ahead}"), F.lit(0.0))
        return F.max(F.when(F.col("ahead") == ahead, value))

    rows = weighted.groupBy(*PAIR).agg(
        F.max(F.when(F.col("ahead") == 1, F.col("sold"))).cast("long").alias("actual_units"),
        forecast(1).alias("forecast_units"), forecast(0).alias("next_units"))
    return rows.where("forecast_units is not null")

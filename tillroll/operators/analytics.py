"""Customer segmentation and revenue forecasting over typed sale lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.reports import attach_scalar, customer_rfm

# Segment names by (recency score, combined frequency/monetary score), scores 1..3.
SEGMENTS = {
    (3, 3): "champions",
    (3, 2): "loyal",
    (3, 1): "new or occasional",
    (2, 3): "loyal",
    (2, 2): "needs attention",
    (2, 1): "about to sleep",
    (1, 3): "at risk",
    (1, 2): "hibernating",
    (1, 1): "lost",
}


def _tercile_score(value: str, cut: str, higher_is_better: bool = True):
    low, high = F.col(cut)[0], F.col(cut)[1]
    score = F.when(F.col(value) <= low, 1).when(F.col(value) <= high, 2).otherwise(3)
    return score if higher_is_better else (F.lit(4) - score)


def customer_segment_assignments(sales: DataFrame) -> DataFrame:
    """Each customer's RFM scores (terciles, 3 = best) and segment name.

    Tercile boundaries come from one distributed quantile sketch per measure,
    attached to every customer as a one-row lookup; no global sort or
    single-partition window over customers is needed.
    """
    rfm = customer_rfm(sales)
    cuts = rfm.agg(
        F.percentile_approx("recency_days", [1 / 3, 2 / 3], 1000).alias("r_cut"),
        F.percentile_approx("frequency", [1 / 3, 2 / 3], 1000).alias("f_cut"),
        F.percentile_approx(F.col("monetary").cast("double"), [1 / 3, 2 / 3], 1000).alias("m_cut"),
    )
    scored = attach_scalar(rfm, cuts).select(
        "feed", "client_id", "recency_days", "frequency", "monetary",
        _tercile_score("recency_days", "r_cut", higher_is_better=False).alias("r_score"),
        _tercile_score("frequency", "f_cut").alias("f_score"),
        _tercile_score("monetary", "m_cut").alias("m_score"),
    )
    fm = F.round((F.col("f_score") + F.col("m_score")) / 2).cast("int")
    mapping = F.create_map(*[x for (r, f), name in SEGMENTS.items() for x in (F.lit(f"{r}{f}"), F.lit(name))])
    return scored.withColumn("segment", mapping[F.concat(F.col("r_score").cast("string"), fm.cast("string"))])


def customer_segments(sales: DataFrame) -> DataFrame:
    """Customers, mean recency, frequency and spend, and revenue share per segment and feed."""
    seg = customer_segment_assignments(sales)
    agg = seg.groupBy("feed", "segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_orders"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.sum("monetary").cast("decimal(20,2)").alias("revenue"),
    )
    totals = seg.groupBy("feed").agg(F.sum("monetary").cast("double").alias("_feed_revenue"))
    return agg.join(F.broadcast(totals), "feed").select(
        "feed", "segment", "n_customers", "avg_recency_days", "avg_orders", "avg_monetary", "revenue",
        (F.col("revenue").cast("double") / F.col("_feed_revenue")).alias("revenue_share"),
    )


FORECAST_SCHEMA = (
    "channel string, month string, revenue double, fitted double, trend double, "
    "season_index double, is_forecast boolean"
)


def _fit_channel(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_index")
        idx = pdf["month_index"].to_numpy(dtype=float)
        rev = pdf["revenue"].to_numpy(dtype=float)
        moy = pdf["month_of_year"].to_numpy(dtype=int)
        # An unfinished month would drag the trend down; it is only fitted on where there is nothing else.
        whole = pdf["is_whole"].to_numpy(dtype=bool)
        known = whole if whole.any() else np.ones(len(idx), dtype=bool)
        # Linear trend by least squares, then a multiplicative index per month of year.
        if known.sum() >= 2:
            slope, intercept = np.polyfit(idx[known], rev[known], 1)
        else:
            slope, intercept = 0.0, float(rev[known].mean())
        trend = intercept + slope * idx
        ratio = np.where(trend > 0, rev / np.where(trend > 0, trend, 1.0), 1.0)
        season = {m: float(np.mean(ratio[known & (moy == m)])) for m in range(1, 13) if (known & (moy == m)).any()}
        fitted = trend * np.array([season.get(m, 1.0) for m in moy])
        last = int(idx.max())
        future = np.arange(last + 1, last + 1 + horizon)
        f_moy = (future % 12) + 1
        f_trend = intercept + slope * future
        f_season = np.array([season.get(int(m), 1.0) for m in f_moy])
        hist = pd.DataFrame({
            "channel": pdf["channel"].iloc[0],
            "month": [f"{int(i) // 12:04d}-{int(i) % 12 + 1:02d}" for i in idx],
            "revenue": rev, "fitted": fitted, "trend": trend,
            "season_index": [season.get(int(m), 1.0) for m in moy], "is_forecast": False,
        })
        fut = pd.DataFrame({
            "channel": pdf["channel"].iloc[0],
            "month": [f"{int(i) // 12:04d}-{int(i) % 12 + 1:02d}" for i in future],
            "revenue": np.nan, "fitted": f_trend * f_season, "trend": f_trend,
            "season_index": f_season, "is_forecast": True,
        })
        return pd.concat([hist, fut], ignore_index=True)

    return fit


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 6) -> DataFrame:
    """Monthly revenue per channel with a trend-times-season fit and ``horizon`` months ahead.

    The monthly aggregation is distributed; each channel's monthly series (a few
    dozen points) is then fitted in one small pandas group.  The last month counts as unfinished, and is left out of the
    fit, if the channel has no sale on its last day.
    """
    monthly = sales.where(F.col("event_dt").isNotNull()).groupBy(
        "channel",
        (F.year("event_dt") * 12 + F.month("event_dt") - 1).alias("month_index"),
        F.month("event_dt").alias("month_of_year"),
    ).agg(F.sum("total_price").cast("double").alias("revenue"), F.max("event_dt").cast("date").alias("latest"))
    last = F.max("month_index").over(Window.partitionBy("channel"))
    monthly = monthly.withColumn("is_whole", (F.col("month_index") < last) | (F.col("latest") == F.last_day("latest"))).drop("latest")
    return monthly.groupBy("channel").applyInPandas(_fit_channel(horizon), FORECAST_SCHEMA)

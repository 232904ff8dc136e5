"""Sharding along a Hilbert curve, so that a filter on any of several metadata columns reads few files.

Each column is quantised at its own quantiles, which makes every row a point on a small grid.  A Hilbert curve visits
the cells of the grid so that neighbours on the curve are neighbours in every column.  Rows are put in the order of
their cell and cut into runs of equal length; each run is a shard with a narrow range of values in all columns.

The grid has ``2 ** (BITS * columns)`` cells, however many rows there are, so tables by cell are small enough to
broadcast.  A cell with very many rows is numbered in ``LANES`` parts side by side.

Nulls sort before all values.  Rows may repeat; each copy gets a place of its own.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 3
LANES = 64


def curve_position(point: tuple[int, ...], bits: int = BITS) -> int:
    """Where the Hilbert curve visits ``point``, counted from 0.

    Goes from the coarsest halving of the grid to the finest.  In each half-size cube the curve is a mirrored and
    turned copy of itself, which is undone in the remaining coordinates.
    """
    axes, position = list(point), 0
    for level in reversed(range(bits)):
        size = 1 << level
        for i in range(len(axes)):
            if axes[i] & size:
                axes[0] ^= size - 1
            else:
                swapped = (axes[0] ^ axes[i]) & (size - 1)
                axes[0] ^= swapped
                axes[i] ^= swapped
    carried = 0
    gray = [axes[0]]
    for axis in axes[1:]:
        gray.append(axis ^ gray[-1])
    for level in reversed(range(1, bits)):
        if gray[-1] & (1 << level):
            carried ^= (1 << level) - 1
    for level in reversed(range(bits)):
        for axis in gray:
            position = position << 1 | ((axis ^ carried) >> level & 1)
    return position


def with_text_rank(rows: DataFrame, text: str, rank: str) -> DataFrame:
    """``rows`` with a number ``rank`` in the order of the whole texts in the column ``text``; null where that is null.

    The ranks have gaps: they are numbered partition by partition after a distributed sort of the distinct texts.
    """
    texts = rows.select(F.col(text).alias("__text")).where("__text is not null").distinct().orderBy("__text")
    ranked = texts.select("__text", F.monotonically_increasing_id().alias(rank)).checkpoint()
    return rows.join(ranked, rows[text] == ranked["__text"], "left").drop("__text")


def order_rows(rows: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """``rows`` with ``row_number`` (gapless from 0) along the Hilbert curve through numeric ``dimensions``.

    The rows are read several times and must come from a written table or a checkpoint.
    """
    names = [f"__{i}" for i in range(len(dimensions))]
    points = rows.select("*", *(d.cast("double").alias(n) for n, d in zip(names, dimensions.values())))
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = points.select(*(F.percentile_approx(n, steps, 10_000).alias(n) for n in names)).first()
    level = lambda n: sum((F.coalesce(F.col(n) >= F.lit(c), F.lit(False)).cast("int") for c in cuts[n] or []), F.lit(0))
    cell = sum((level(n) * (1 << BITS * i) for i, n in enumerate(names)), F.lit(0))
    lane = F.pmod(F.monotonically_increasing_id(), F.lit(LANES)).cast("int")
    placed = points.select(rows["*"], cell.alias("__cell"), lane.alias("__lane"))

    curve = [
        (sum(x << BITS * i for i, x in enumerate(point)), curve_position(point))
        for point in product(range(1 << BITS), repeat=len(names))
    ]
    visits = rows.sparkSession.createDataFrame(curve, "__cell int, __visit int")
    filled = placed.groupBy("__cell", "__lane").agg(F.count("*").alias("__rows")).join(F.broadcast(visits), "__cell")
    up_to = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    by_visit = filled.groupBy("__visit").agg(F.sum("__rows").alias("__all"))
    before = by_visit.select("__visit", F.coalesce(F.sum("__all").over(up_to(Window.orderBy("__visit"))), F.lit(0)).alias("__before"))
    within = F.coalesce(F.sum("__rows").over(up_to(Window.partitionBy("__visit").orderBy("__lane"))), F.lit(0))
    offsets = filled.select("__cell", "__lane", "__visit", within.alias("__within")).join(F.broadcast(before), "__visit")
    offsets = offsets.select("__cell", "__lane", (F.col("__before") + F.col("__within")).alias("__offset"))
    in_lane = F.row_number().over(Window.partitionBy("__cell", "__lane").orderBy(*rows.columns))
    numbered = placed.withColumn("__place", in_lane).join(F.broadcast(offsets), ["__cell", "__lane"])
    return numbered.select(*rows.columns, (F.col("__offset") + F.col("__place") - 1).cast("long").alias("row_number"))


def cut_runs(ordered: DataFrame, shards: int) -> DataFrame:
    """Cut numbered rows into runs whose lengths differ by one at most: ``shard`` and ``slot`` within it, from 0."""
    count = ordered.count()
    small, larger = divmod(count, shards)  # the first ``larger`` runs hold one row more
    number, edge = F.col("row_number"), larger * (small + 1)
    late = number - edge
    return ordered.withColumns(
        {
            "shard": F.when(number < edge, F.floor(number / (small + 1))).otherwise(larger + F.floor(late / max(small, 1))).cast("int"),
            "slot": F.when(number < edge, number % (small + 1)).otherwise(late % max(small, 1)).cast("long"),
        }
    )
